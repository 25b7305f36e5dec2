"""Run any report, job, stream or model from the command line.

Each is exposed as a subcommand, with its keyword arguments as options. The business date or run time
is always required: the scheduler can supply it, and a default would bill on the wrong date.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from typing import get_args

from partnerledger.catalog import discover_queries
from partnerledger.jobs.bookkeeping import retry_on_conflict
from partnerledger.plans.lookups import NotFoundError
from partnerledger.policy import Policy
from partnerledger.session import build_session
from partnerledger.sources.tables import open_tables
from partnerledger.streaming.runner import Pace

ALWAYS_REQUIRED = ("today", "run_at")


def read_policy(path: str) -> Policy:
    """Load a policy from a JSON file whose values override the defaults."""
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    return Policy(
        **overrides
        | {
            "standard_rate": Decimal(
                str(overrides.get("standard_rate", Policy.standard_rate))
            )
        }
    )


def read_pace(text: str) -> Pace:
    """A stream's pace from JSON text such as ``{"every": "1 minute"}``."""
    return Pace(**json.loads(text))


# Maps each parameter type to its argparse converter and metavar.
OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    Policy: (read_policy, "FILE.json"),
    Pace: (read_pace, "JSON"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per catalog entry."""
    parser = argparse.ArgumentParser(
        prog="partnerledger", description=__doc__.split("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in sorted(discover_queries().items()):
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        _add_arguments(subparser, query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    query = arguments.pop("query")
    save_path = arguments.pop("save")
    spark = build_session()
    try:
        result_df = retry_on_conflict(partial(query, spark, **arguments))
    except NotFoundError as error:
        raise SystemExit(str(error)) from None
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(50, truncate=40)
    if arguments.get("out_dir"):
        manifest = open_tables(spark, arguments["out_dir"]).manifest
        print(f"ledger at version {manifest.version}")
        for name, path in manifest.exports.items():
            print(f"{name}: {path}")


def _add_arguments(subparser: argparse.ArgumentParser, query: Callable) -> None:
    subparser.set_defaults(query=query)
    subparser.add_argument("data_dir", help="an extract or a ledger to read")
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing its start",
    )
    for name, parameter in inspect.signature(query).parameters.items():
        if name == "out_dir":
            subparser.add_argument("out_dir", help="the ledger to commit to")
        elif parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + name.replace("_", "-")
            option_type = (*get_args(parameter.annotation), parameter.annotation)[0]
            if option_type is bool:
                subparser.add_argument(flag, action="store_true")
                continue
            converter, metavar = OPTION_TYPES[option_type]
            required = name in ALWAYS_REQUIRED or parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                type=converter,
                metavar=metavar,
                required=required,
                default=argparse.SUPPRESS,
            )
