"""Test traffic CSV imports. The malformed files are synthetic test data."""

import os
from datetime import date, datetime

import pytest

from partnerledger import open_tables
from partnerledger.jobs.intake import partner_intake
from partnerledger.jobs.traffic import traffic_csv_import, traffic_insert_missing
from partnerledger.operators.traffic import (
    validate_records,
    chunk_uploads,
    read_records,
    with_partner_ids,
)
from tests.support import extract, partner, make_request, stored, make_upload, values

HEADER = "partner_email,traffic_delivered,warm_leads_sent\n"
STORED_ROW = {
    "report_id": 7,
    "partner_id": 1,
    "report_month": "2025-05-01",
    "traffic_delivered": 1,
    "created_at": "2025-06-01 00:00",
}
TRAFFIC_COLUMNS = ("report_id", "partner_id", "traffic_delivered", "warm_leads_sent")


@pytest.fixture
def data(tmp_path):
    records = 'p1@test.example,5,5\np1@test.example,"1,250",12abc\n\np2@test.example,,3\nnew@test.example,1,1\n'
    return extract(
        tmp_path,
        partners=[partner(1), partner(2)],
        monthly_traffic_reports=[STORED_ROW],
        traffic_uploads=[
            make_upload(1, HEADER + records + "p2@test.example,3000000000,1"),
            make_upload(2, HEADER + "p1@test.example,9,9", uploaded_at=None),
            make_upload(3, HEADER + '"p1@test.example,8,8'),
            make_upload(4, HEADER),
        ],
        api_requests=[
            make_request(
                1, "partner_create", {"name": "New", "email": "new@test.example"}
            )
        ],
    )


def test_import_upserts_quarantines_and_is_idempotent(spark, data, out):
    for _ in range(2):
        traffic_csv_import(spark, data, out)
        rows = stored(
            spark, out, "monthly_traffic_reports", *TRAFFIC_COLUMNS, "created_at"
        )
        assert rows == [
            (7, 1, 1, 12, datetime(2025, 6, 1)),
            (8, 2, 0, 3, datetime(2025, 6, 15, 8)),
        ]
        history = stored(
            spark,
            out,
            "upload_history",
            "upload_id",
            "outcome",
            "records_total",
            "records_failed",
        )
        assert history == [
            (1, "imported", 5, 2),
            (2, "imported", 1, 0),
            (3, "malformed", 0, 0),
            (4, "missing_columns", 0, 0),
        ]
        assert stored(
            spark, out, "quarantine", "source_id", "item", "reason", "content"
        ) == [
            (1, "4", "unknown_partner", "new@test.example"),
            (1, "5", "count_out_of_range", "p2@test.example"),
            (3, "", "malformed", "3.csv"),
            (4, "", "missing_columns", "4.csv"),
        ]

    partner_intake(spark, data, out)
    traffic_csv_import(spark, data, out)
    assert stored(spark, out, "monthly_traffic_reports", *TRAFFIC_COLUMNS)[-1] == (
        9,
        3,
        1,
        1,
    )
    assert "unknown_partner" not in stored(spark, out, "quarantine", "reason")


def test_csv_directory_is_imported_for_given_month(spark, data, out, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "leads + visits (2).csv").write_bytes(
        (HEADER + "p2@test.example,40,4\n").replace("\n", "\r\n").encode()
    )
    (csv_dir / "ragged.csv").write_text(HEADER + "p1@test.example,1\n")
    (csv_dir / "notes.txt").write_text("not a CSV file")
    merged_df = traffic_csv_import(
        spark, data, out, csv_dir=str(csv_dir), report_month=date(2025, 4, 1)
    )
    assert values(
        merged_df, "partner_id", "report_month", "traffic_delivered", "effect"
    ) == [
        (1, date(2025, 5, 1), 1, "kept"),
        (2, date(2025, 4, 1), 40, "inserted"),
    ]
    assert stored(spark, out, "upload_history", "filename", "outcome") == [
        ("leads + visits (2).csv", "imported"),
        ("ragged.csv", "malformed"),
    ]


def test_upload_history_records_every_csv_file_with_utc_timestamp(
    spark, data, out, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for hour, name in enumerate(["a.csv", "empty.csv", "B.CSV", "_c.csv"]):
        (csv_dir / name).write_text(
            "" if name == "empty.csv" else f"{HEADER}p1@test.example,{hour},0"
        )
        os.utime(csv_dir / name, (0, 3600 * hour))
    merged_df = traffic_csv_import(
        spark, data, out, csv_dir=str(csv_dir), report_month=date(2025, 5, 20)
    )
    assert values(merged_df, "stored_report_id", "traffic_delivered", "effect") == [
        (7, 3, "updated")
    ]
    history = stored(spark, out, "upload_history", "uploaded_at", "filename", "outcome")
    assert [
        (uploaded_at.hour, name, outcome) for uploaded_at, name, outcome in history
    ] == [
        (0, "a.csv", "imported"),
        (1, "empty.csv", "missing_columns"),
        (2, "B.CSV", "imported"),
        (3, "_c.csv", "imported"),
    ]


def test_upsert_updates_all_existing_rows_for_same_partner_and_month(run):
    rows = [STORED_ROW, STORED_ROW | {"report_id": 8}]
    uploads = [make_upload(1, HEADER + "p1@test.example,5,6")]
    merged_df = run(
        traffic_csv_import,
        partners=[partner(1)],
        monthly_traffic_reports=rows,
        traffic_uploads=uploads,
    )
    assert values(merged_df) == [
        (1, date(2025, 5, 1), 5, 6, "updated", 1, report_id) for report_id in (7, 8)
    ]


def test_csv_directory_requires_report_month(spark, data):
    with pytest.raises(ValueError):
        traffic_csv_import(spark, data, csv_dir=data)


def test_missing_months_are_backfilled_once(spark, tmp_path, out):
    partners = [
        partner(1),
        partner(2, created_at="2025-05-31 10:00"),
        partner(3, created_at="2025-06-01 00:00"),
    ]
    data = extract(
        tmp_path,
        partners=partners,
        monthly_traffic_reports=[STORED_ROW | {"report_month": "2025-04-01"}],
    )
    assert values(traffic_insert_missing(spark, data, out), "inserted") == [
        False,
        True,
        True,
    ]
    assert values(traffic_insert_missing(spark, data, out), "inserted") == [
        False,
        False,
        False,
    ]
    assert stored(spark, out, "monthly_traffic_reports", *TRAFFIC_COLUMNS) == [
        (7, 1, 1, None),
        (8, 1, 0, 0),
        (9, 2, 0, 0),
    ]


def test_chunk_size_does_not_affect_parsed_records(spark, awkward):
    uploads_df, partners_df = (
        open_tables(spark, awkward)[name] for name in ("traffic_uploads", "partners")
    )
    large_chunk_rows, small_chunk_rows = (
        values(
            validate_records(
                with_partner_ids(
                    read_records(chunk_uploads(uploads_df, chunk_size)), partners_df
                )
            )
        )
        for chunk_size in (1000, 2)
    )
    assert small_chunk_rows == large_chunk_rows
