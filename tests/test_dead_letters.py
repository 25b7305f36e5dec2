"""Tests for JSON Lines feeds and the replay of early-arriving payments. The malformed lines are synthetic."""

import gzip
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from partnerledger import open_tables
from partnerledger.jobs import cycle
from partnerledger.jobs.dead_letters import feed_audit_run, payment_replay_run
from partnerledger.jobs.invoicing import mark_invoices_sent
from partnerledger.policy import BILLING_TIME, DEFAULT_POLICY
from partnerledger.sources.json_lines import read_lines, parse_feed_lines
from partnerledger.sources.schemas import FEED_TABLES, CORE_TABLES
from partnerledger.streaming.payments import (
    payment_event_windows_stream,
    payment_webhook_stream,
    webhook_json_stream,
)
from partnerledger.streaming.runner import Pace
from tests.support import (
    add_file,
    make_event,
    extract,
    invoice,
    partner,
    receipt,
    stored,
    values,
)


def convert_feeds_to_json(source_dir: str, target_dir: Path) -> str:
    """Mirror the extract, splitting each feed into one uncompressed and one gzipped JSON Lines file."""
    target_dir.mkdir()
    for table in CORE_TABLES:
        (target_dir / f"{table}.parquet").symlink_to(f"{source_dir}/{table}.parquet")
    for feed in FEED_TABLES:
        lines = [
            json.dumps(row, default=str)
            for row in pq.read_table(f"{source_dir}/{feed}.parquet").to_pylist()
        ]
        (feed_dir := target_dir / f"{feed}.jsonl").mkdir()
        (feed_dir / "a.jsonl").write_text("\n".join(lines[::2]))
        (feed_dir / "b.jsonl.gz").write_bytes(
            gzip.compress("\r\n".join(lines[1::2]).encode())
        )
    return str(target_dir)


def test_json_lines_feeds_match_parquet_feeds(spark, awkward, tmp_path):
    data = convert_feeds_to_json(awkward, tmp_path / "json")
    for feed in FEED_TABLES:
        assert (
            open_tables(spark, data)[feed].dtypes
            == open_tables(spark, awkward)[feed].dtypes
        )
        assert stored(spark, data, feed) == stored(spark, awkward, feed)


def test_json_lines_streams_match_parquet_and_deduplicate_dead_letters(
    spark, awkward, tmp_path, out, stop_at
):
    data = convert_feeds_to_json(awkward, tmp_path / "json")
    trigger = Pace(files_per_batch=2)
    Path(data, "payment_events.jsonl", "c.jsonl").write_text(
        '{"event_id":\n{"event_id":\n{}\n'
    )
    with stop_at("_commits/0000000002"):
        payment_webhook_stream(spark, data, out, pace=trigger)
    assert values(payment_webhook_stream(spark, data, out, pace=trigger)) == values(
        payment_webhook_stream(spark, awkward)
    )
    dead_letters = [("missing_event_id", "{}", 1), ("not_json", '{"event_id":', 2)]
    assert (
        stored(spark, out, "feed_dead_letters", "fault", "line", "line_count")
        == dead_letters
    )

    payment_event_windows_stream(spark, data, out)
    outcome_counts = feed_audit_run(spark, data, out).filter("feed = 'payment_events'")
    valid_count = len(stored(spark, awkward, "payment_events"))
    assert values(outcome_counts, "outcome", "line_count") == [
        ("missing_event_id", 1),
        ("not_json", 2),
        ("sound", valid_count),
    ]
    assert (
        stored(spark, out, "feed_dead_letters", "fault", "line", "line_count")
        == dead_letters
    )


def test_feed_combines_parquet_and_json_lines(spark, tmp_path):
    invoices = [
        invoice(invoice_id, external_invoice_id=f"X{invoice_id}")
        for invoice_id in (1, 2, 3)
    ]
    data = extract(tmp_path, invoices=invoices, payment_events=[make_event("A", "X1")])
    event = make_event("B", "X2")
    Path(data, "payment_events.jsonl").write_text(
        json.dumps(event | {"body": json.loads(event["body"])})
    )
    assert stored(spark, data, "payment_events", "event_id") == ["A", "B"]
    assert values(
        payment_webhook_stream(spark, data).filter("has_payment"), "invoice_id"
    ) == [1, 2]


def test_parses_values_strictly_and_normalizes_timestamps_to_utc(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    valid_record = {
        "upload_id": "7",
        "filename": "a.csv",
        "report_month": "2025-05-01",
        "unknown": [1],
    }
    expected_errors = {
        json.dumps(
            valid_record | {"uploaded_at": "2025-06-02T12:00:00.000005+02:00"}
        ): None,
        json.dumps(valid_record | {"uploaded_at": "2025-06-02 10:00:00.000005"}): None,
        json.dumps(valid_record | {"uploaded_at": 2025}): "unreadable_uploaded_at",
        json.dumps(valid_record | {"upload_id": 1.5}): "unreadable_upload_id",
        json.dumps(valid_record | {"upload_id": 2**63}): "unreadable_upload_id",
        json.dumps(
            valid_record | {"report_month": "2025-05"}
        ): "unreadable_report_month",
        json.dumps(valid_record | {"filename": None}): "missing_filename",
        **dict.fromkeys(
            ["", "null", json.dumps([valid_record]), json.dumps(valid_record) * 2],
            "not_json",
        ),
    }
    (tmp_path / "uploads [1]").write_text("\n".join(expected_errors))
    parsed_df = parse_feed_lines(
        read_lines(spark.read, str(tmp_path / "uploads [1]")), "traffic_uploads"
    )
    assert dict(values(parsed_df, "line", "fault")) == expected_errors
    valid_rows = values(
        parsed_df.filter("fault IS NULL"), "upload_id", "report_month", "uploaded_at"
    )
    assert valid_rows == [(7, date(2025, 5, 1), datetime(2025, 6, 2, 10, 0, 0, 5))] * 2


def test_feed_audit_requires_json_feeds(spark, awkward):
    with pytest.raises(FileNotFoundError):
        feed_audit_run(spark, awkward)


def test_malformed_receipt_does_not_block_valid_receipts(spark, tmp_path, out):
    data = extract(
        tmp_path, partners=[partner(1)], invoices=[invoice(1, status="pending")]
    )
    (tmp_path / "receipts.json").write_text(
        f'{{"receipt_id": 2,\n{json.dumps(receipt(1, 1))}'
    )
    assert values(
        mark_invoices_sent(spark, data, out, receipts_dir=f"{tmp_path}/receipts.json"),
        "status",
    ) == ["sent"]
    assert stored(spark, out, "feed_dead_letters", "feed", "line") == [
        ("provider_receipts", '{"receipt_id": 2,')
    ]


def test_replays_early_payments_after_receipt_arrives(spark, tmp_path, out, stop_at):
    early_events = [
        make_event("A", "X1"),
        make_event("A", "X1", received_at="2025-06-06 09:00"),
        make_event("B", "X9"),
        make_event("C", None),
    ]
    invoices = [invoice(invoice_id, status="pending") for invoice_id in (1, 2, 3)]
    data = extract(
        tmp_path, partners=[partner(1)], invoices=invoices, payment_events=early_events
    )
    webhook = {
        "event_id": "D",
        "received_at": "2025-06-07T08:00:00Z",
        "payload": json.loads(make_event("D", "X2")["body"]),
    }
    (webhook_path := tmp_path / "hooks.jsonl").write_text(
        f"{json.dumps(webhook)}\n{json.dumps(webhook)}\n{{"
    )
    payment_webhook_stream(spark, data, out)
    webhook_json_stream(spark, data, out, json_dir=str(webhook_path))
    add_file(
        data,
        "provider_receipts",
        [receipt(invoice_id, invoice_id) for invoice_id in (1, 2, 3)],
    )
    mark_invoices_sent(spark, data, out)

    with stop_at("_commits"):
        payment_replay_run(spark, data, out)
    x1_paid_at = datetime(2025, 6, 6, 9)
    x2_paid_at = datetime(2025, 6, 7, 8)
    unmatched_row = ("X9", None, "still_unknown", 1, datetime(2025, 6, 5, 10, 1))
    expected = [
        ("X1", 1, "applied", 2, x1_paid_at),
        ("X2", 2, "applied", 2, x2_paid_at),
        unmatched_row,
    ]
    assert values(payment_replay_run(spark, data, out)) == expected
    assert values(payment_replay_run(spark, data, out)) == [unmatched_row]
    assert stored(spark, out, "invoices", "status", "paid_date") == [
        ("paid", x1_paid_at),
        ("paid", x2_paid_at),
        ("sent", None),
    ]
    assert stored(spark, out, "payment_dead_letters", "event_id") == ["B", "C"]
    assert stored(spark, out, "webhook_dead_letters", "line") == ["{"]
    assert values(
        webhook_json_stream(spark, data, out, json_dir=str(webhook_path))
    ) == [
        ("applied", "X2", 2, 2, 1, x2_paid_at),
        ("broken", None, None, 1, 0, None),
    ]

    Path(data, "api_requests.jsonl").mkdir()
    steps = [
        job
        for job, _ in cycle._build_steps(
            open_tables(spark, out), BILLING_TIME, None, DEFAULT_POLICY
        )
    ]
    assert (
        steps[0] is feed_audit_run
        and steps[steps.index(mark_invoices_sent) + 1] is payment_replay_run
    )
