from datetime import date

import pytest

from partnerledger.catalog import discover_queries
from partnerledger.cli import build_parser, main, read_policy
from partnerledger.streaming.runner import Pace
from tests.support import completed, extract, partner, values


def test_report_uses_given_date_and_policy(spark, tmp_path):
    data = extract(
        tmp_path,
        partners=[partner(1, commission_rate=None)],
        bookings=[completed(1, 1000)],
    )
    (tmp_path / "policy.json").write_text(
        '{"standard_rate": 12.5, "billing_wait_days": 1}'
    )
    result_path = str(tmp_path / "result")
    main(
        [
            "commission_lines",
            data,
            "--today",
            "2025-04-02",
            "--policy",
            str(tmp_path / "policy.json"),
            "--save",
            result_path,
        ]
    )
    assert values(spark.read.parquet(result_path), "line_item_amount") == [125]


def test_job_prints_export_paths(spark, tmp_path, out, capsys):
    main(["dashboard_stats", extract(tmp_path), out, "--today", "2025-06-15"])
    assert f"dashboard_stats: file:{out}/" in capsys.readouterr().out


def test_unknown_partner_exits_with_not_found(spark, tmp_path):
    with pytest.raises(SystemExit, match="partner 5 not found"):
        main(
            [
                "partner_report_lookup",
                extract(tmp_path),
                "--today",
                "2025-06-15",
                "--partner-id",
                "5",
            ]
        )


def test_parses_typed_options_and_requires_today():
    parser = build_parser()
    args = parser.parse_args(
        [
            "booking_stats_stream",
            "in",
            "out",
            "--today",
            "2025-01-02",
            "--pace",
            '{"every": "1 minute"}',
        ]
    )
    assert (args.today, args.pace) == (date(2025, 1, 2), Pace(every="1 minute"))
    with pytest.raises(SystemExit):
        parser.parse_args(["consolidated_invoicing_run", "in", "out"])


def test_rejects_policy_with_invalid_deadline_day(tmp_path):
    (tmp_path / "policy.json").write_text('{"deadline_day": 31}')
    with pytest.raises(ValueError, match="every month"):
        read_policy(str(tmp_path / "policy.json"))


def test_help_lists_all_queries():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_queries())
