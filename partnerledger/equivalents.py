"""Reference SQL that defines each query's expected result with default arguments.

The statements target DuckDB and favour simplicity over scalability. Tests compare the Spark
output against them. Each is stored in the ``sql`` directory of its query's package.
A ``{{package/name}}`` directive includes another statement's SQL.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a report, job or stream, or ``None`` if it has no SQL equivalent."""
    package = query.__module__.removeprefix("partnerledger.").partition(".")[0]
    sql_file = _sql_path(package, query.__name__)
    return _expand_includes(sql_file) if sql_file.is_file() else None


def _sql_path(package: str, name: str) -> Traversable:
    return files("partnerledger") / package / "sql" / f"{name}.sql"


def _expand_includes(sql_file: Traversable) -> str:
    return INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_sql_path(*match.groups())),
        sql_file.read_text(encoding="utf-8"),
    )
