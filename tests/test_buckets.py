"""Tests that bookings writes scale by adding tasks, keeping task size and file count bounded."""

import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from partnerledger import open_tables
from partnerledger.jobs.cycle import monthly_cycle_run
from partnerledger.jobs.deletion import cascade_delete
from partnerledger.jobs.edits import booking_changes_merge
from partnerledger.jobs.upkeep import compact_tables
from partnerledger.sources import files, filing
from partnerledger.sources.tables import manifest_path
from tests.support import (
    add_file,
    booking,
    extract,
    make_form,
    partner,
    make_request,
    stored,
    values,
)

BOOKING_COUNT = 1000


@pytest.fixture
def data(tmp_path):
    return extract(
        tmp_path,
        partners=[partner(n) for n in range(25)],
        bookings=[
            booking(n, n % 25, invoiced=n % 4 == 0) for n in range(BOOKING_COUNT)
        ],
        api_requests=[make_request(1, "booking_delete", booking_id=1)],
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, configure, many_slices):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": request.param,
            "spark.sql.shuffle.partitions": "13",
        }
    )


def mock_large_file_size(monkeypatch) -> None:
    monkeypatch.setattr(files, "size", lambda spark, path: 300 * 2**20)


def assert_balanced_writes(spark, output_dir: str) -> None:
    """Assert that each task wrote at most 20% of the bookings and each bucket has at most one file per section."""
    layout = open_tables(spark, output_dir).layout("bookings")
    rows_per_task = Counter()
    files_per_bucket = Counter()
    for directory in layout.filed():
        for file in Path(urlparse(directory).path).rglob("part-*"):
            rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
            files_per_bucket[file.parent, file.name.rpartition("_")[2]] += 1
    assert max(rows_per_task.values()) <= BOOKING_COUNT / 5
    assert set(files_per_bucket.values()) == {1}
    assert len(files_per_bucket) <= 3 * layout.buckets


def test_merge_balances_writes_for_large_table(
    spark, data, out, either_join, monkeypatch
):
    mock_large_file_size(monkeypatch)
    assert values(booking_changes_merge(spark, data, out), "booking_id") == [
        0,
        *range(2, BOOKING_COUNT),
    ]
    assert_balanced_writes(spark, out)


def test_cascade_delete_balances_writes_for_large_table(spark, data, out, monkeypatch):
    add_file(data, "api_requests", [make_request(2, "partner_delete", partner_id=3)])
    mock_large_file_size(monkeypatch)
    cascade_delete(spark, data, out)
    assert stored(spark, out, "bookings", "booking_id") == [
        n for n in range(BOOKING_COUNT) if n != 1 and n % 25 != 3
    ]
    assert_balanced_writes(spark, out)


@pytest.mark.parametrize("job", [cascade_delete, booking_changes_merge])
def test_balances_writes_for_small_files_with_many_rows(
    spark, data, out, either_join, monkeypatch, job
):
    monkeypatch.setattr(filing, "BUCKET_BYTES", 8 * 2**10)
    assert (
        filing.estimate_bucket_count(spark, "bookings", [f"{data}/bookings.parquet"])
        < 5
    )
    job(spark, data, out)
    assert stored(spark, out, "bookings", "booking_id") == [0, *range(2, BOOKING_COUNT)]
    assert_balanced_writes(spark, out)


def test_cascade_delete_balances_writes_for_small_files_with_long_strings(
    spark, tmp_path, out, monkeypatch
):
    data = extract(
        tmp_path,
        bookings=[booking(n, notes="x" * 10_000) for n in range(BOOKING_COUNT)],
        api_requests=[make_request(1, "booking_delete", booking_id=0)],
    )
    monkeypatch.setattr(filing, "BUCKET_BYTES", 2**19)
    assert files.size(spark, f"{data}/bookings.parquet") < filing.BUCKET_BYTES
    assert values(cascade_delete(spark, data, out)) == [("bookings", "0", "deleted")]
    assert stored(spark, out, "bookings") == stored(spark, data, "bookings")[1:]
    assert_balanced_writes(spark, out)


def test_monthly_cycle_balances_writes_for_large_table(spark, data, out, monkeypatch):
    form_data = {"status_2": "completed", "final_revenue_2": "100"}
    add_file(data, "verification_forms", [make_form(1, 2)])
    add_file(
        data,
        "api_requests",
        [make_request(2, "form_submit", form_data, token="token-1")],
    )
    mock_large_file_size(monkeypatch)
    monthly_cycle_run(spark, data, out)
    assert stored(spark, out, "bookings", "booking_id", "invoiced") == [
        (n, n == 2 or n % 4 == 0) for n in range(BOOKING_COUNT)
    ]
    assert_balanced_writes(spark, out)


def test_bucket_count_increases_when_table_grows(
    spark, data, out, either_join, monkeypatch
):
    compact_tables(spark, data, out)
    mock_large_file_size(monkeypatch)
    assert values(booking_changes_merge(spark, data, out), "booking_id") == [
        0,
        *range(2, BOOKING_COUNT),
    ]
    assert_balanced_writes(spark, out)
    add_file(data, "api_requests", [make_request(2, "booking_delete", booking_id=0)])
    booking_changes_merge(spark, data, out)
    assert stored(spark, out, "bookings") == stored(spark, data, "bookings")[2:]


def test_manifest_without_sections_defaults_to_one_per_bucket(
    spark, data, out, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(filing, "MIN_BUCKETS", 5)
        patched.setattr(filing, "SECTIONS_PER_BUCKET", 5)
        compact_tables(spark, data, out)
    path = Path(manifest_path(out, 1))
    manifest = json.loads(path.read_text())
    del manifest["tables"]["bookings"]["sections"]
    path.write_text(json.dumps(manifest))

    def get_open_booking_ids() -> list[int]:
        tables = open_tables(spark, out)
        return values(tables.open_bookings(tables["partners"]), "booking_id")

    expected = [n for n in range(BOOKING_COUNT) if n % 4]
    assert get_open_booking_ids() == expected
    booking_changes_merge(spark, data, out)
    assert get_open_booking_ids() == expected[1:]
