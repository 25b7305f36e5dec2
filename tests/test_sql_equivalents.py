"""Test that every query with a SQL equivalent returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from partnerledger.catalog import discover_queries
from partnerledger.equivalents import equivalent_sql
from partnerledger.jobs.upkeep import compact_tables
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    query for query in discover_queries().values() if equivalent_sql(query)
]

# These queries use a table's partitions, buckets or Bloom filters, if present, when reading or writing it.
LAYOUT_AWARE_QUERIES = (
    "booking_changes_merge",
    "booking_history_replay",
    "booking_stats_stream",
    "consolidated_invoicing_run",
    "invoiced_flag_backfill",
    "payment_webhook_stream",
    "portal_booking_stream",
    "submission_invoicing_stream",
    "verification_submission_run",
)
CASES = [(data, query) for data in ("sample", "awkward") for query in QUERIES_WITH_SQL]
CASES += [("filed", discover_queries()[name]) for name in LAYOUT_AWARE_QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, awkward, tmp_path_factory):
    """Run the selected comparisons concurrently, since query planning dominates run time on small data.

    The edge-case dataset ("awkward") is read with groups split across partitions, and in a time zone
    where one of its timestamps falls in a DST gap. The compacted ledger ("filed") holds the same rows
    in each table's own storage layout.
    """
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    edge_case_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    compact_tables(
        spark, awkward, compacted_dir := str(tmp_path_factory.mktemp("filed"))
    )
    datasets = {
        "sample": (spark, str(samples / "sf0.01")),
        "awkward": (edge_case_session, awkward),
        "filed": (spark, compacted_dir),
    }

    def assert_matches_sql(query, data: str) -> None:
        session, data_dir = datasets[data]
        expected = run_sql(
            equivalent_sql(query), awkward if data == "filed" else data_dir
        )
        assert expected.num_rows
        assert_same_rows(query(session, data_dir), expected)

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(assert_matches_sql, **item.callspec.params)
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "query"), CASES)
def test_query_matches_equivalent_sql(request, comparisons, data, query):
    comparisons[request.node.name].result()
