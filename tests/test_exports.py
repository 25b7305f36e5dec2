import csv
import random
from datetime import date, datetime

from partnerledger.jobs.exports import (
    dashboard_stats,
    invoice_csv_export,
    partner_status_overview,
)
from partnerledger.jobs.quality import constraint_violations
from partnerledger.sources.csv_files import read_csv, write_csv
from tests.support import (
    booking,
    completed,
    get_export_path,
    read_export,
    extract,
    invoice,
    partner,
    stored,
    values,
)


def read_with_python(csv_dir) -> list[dict]:
    rows = []
    for path in sorted(csv_dir.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        None,
        "",
        '""',
        "\\",
        "null",
        *(
            "".join(rng.choices('a ,"\r\n\t\\#é🌿', k=rng.randint(1, 5)))
            for _ in range(2000)
        ),
    ]
    rows = [
        (i, text, datetime(2025, 3, 9, 2, 30, 0, i), text)
        for i, text in enumerate(texts)
    ]
    schema = "id int, middle string, at timestamp_ntz, last string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert values(read_csv(spark, str(tmp_path / "csv"), schema)) == rows
    assert [row["middle"] for row in read_with_python(tmp_path / "csv")] == [
        text or "" for text in texts
    ]


def test_dashboard_stats_exports_expected_metrics(spark, tmp_path, out):
    scheduled = [
        ("2025-01-25", 3500),
        ("2025-02-09", 4200),
        ("2025-02-24", 3800),
        ("2025-01-05", 3200),
        ("2025-01-10", 4500),
    ]
    bookings = [
        booking(i, service_date=day, expected_net_revenue=revenue)
        for i, (day, revenue) in enumerate(scheduled)
    ]
    data_dir = extract(
        tmp_path,
        partners=[partner(1), partner(2), partner(3)],
        bookings=[*bookings, completed(9, 3000)],
    )
    dashboard_stats(spark, data_dir, out, today=date(2025, 1, 10))
    (stats,) = read_export(spark, out, "dashboard_stats")
    assert {name: value for name, value in stats.items() if value != 0} == {
        "partner_count": 3,
        "upcoming_count": 3,
        "needs_verification_count": 2,
        "completed_count": 1,
        "upcoming_revenue": 11500,
        "completed_revenue": 3000,
        "paid_amount": None,
        "outstanding_amount": None,
    }


def test_partner_status_export_is_sorted_by_name(spark, awkward, out, many_slices):
    partner_status_overview(spark, awkward, out)
    rows = read_with_python(get_export_path(spark, out, "partner_status"))
    assert [(row["partner_name"], int(row["partner_id"])) for row in rows] == stored(
        spark, awkward, "partners", "partner_name", "partner_id"
    )


def test_filtered_invoice_export_overwrites_previous_export(spark, tmp_path, out):
    invoices = [
        invoice(1, created_at="2025-02-01 00:00"),
        invoice(2, created_at="2025-01-01 00:00"),
        invoice(3, 2),
        invoice(4, status="paid"),
    ]
    data_dir = extract(tmp_path, partners=[partner(1), partner(2)], invoices=invoices)
    for filters, expected in (
        ({}, ["4", "3", "1", "2"]),
        ({"status": "sent", "partner_id": 1}, ["1", "2"]),
    ):
        invoice_csv_export(spark, data_dir, out, **filters)
        assert [
            row["invoice_id"]
            for row in read_with_python(get_export_path(spark, out, "invoice_list"))
        ] == expected


def test_constraint_violations_reports_nulls_duplicate_keys_and_per_rule_counts(
    spark, tmp_path, out
):
    partners = [
        partner(1),
        partner(1, partner_name=None),
        partner(2, partner_name="x" * 256),
    ]
    data_dir = extract(
        tmp_path, partners=partners, bookings=[booking(1), booking(2, status=None)]
    )
    assert values(constraint_violations(spark, data_dir, out, strict=True)) == [
        ("partners", "partner_email", "unique", "p1@test.example", 2),
        ("partners", "partner_id", "unique", "1", 2),
        ("partners", "partner_name", "length", "x" * 256, 1),
        ("partners", "partner_name", "not_null", None, 1),
    ]
    counts = {
        (row["table_name"], row["column_name"], row["rule_name"]): row["row_count"]
        for row in read_export(spark, out, "violations_per_rule")
    }
    assert (
        counts["partners", "partner_id", "unique"],
        counts["bookings", "partner_id", "reference"],
    ) == (2, 0)
    assert (
        len(counts)
        == read_export(spark, out, "constraint_violations_summary")[0]["rules"]
    )
