"""Shared job utilities: retries, ID assignment, request logging and quarantining of invalid input."""

import random
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.operators.joins import find_logged_keys, flagged
from partnerledger.operators.ordering import SortOrder, with_global_row_number
from partnerledger.operators.requests import (
    deduplicate_requests,
    is_accepted,
    matches_route,
)
from partnerledger.operators.rows import union_by_name
from partnerledger.sources.ledger import Commit, CommitConflict
from partnerledger.sources.schemas import TABLES

MAX_COMMIT_ATTEMPTS = 3
INITIAL_BACKOFF_SECONDS = 0.5

Result = TypeVar("Result")


def retry_on_conflict(
    job: Callable[[], Result], max_attempts: int = MAX_COMMIT_ATTEMPTS
) -> Result:
    """Run a job, retrying on the latest snapshot after a commit conflict. A conflict on the final attempt is raised.

    Uses exponential backoff with jitter so that concurrent jobs do not conflict repeatedly.
    """
    for attempt in range(max_attempts - 1):
        try:
            return job()
        except CommitConflict:
            time.sleep(INITIAL_BACKOFF_SECONDS * 2**attempt * random.uniform(0.5, 1))
    return job()


def with_new_ids(
    commit: Commit, df: DataFrame, order_by: SortOrder, *tables: str
) -> DataFrame:
    """Assign new sequential IDs for each of ``tables``, ordered by ``order_by``. The result is cheap to reuse."""
    commit.prepare_ids(*tables)
    numbered_df, row_count = with_global_row_number(df, order_by, "_number")
    id_columns = {
        TABLES[table].id_column: F.col("_number") + commit.reserve_ids(table, row_count)
        for table in tables
    }
    return numbered_df.withColumns(id_columns).drop("_number")


def get_new_requests(commit: Commit, requests_df: DataFrame, *routes: str) -> DataFrame:
    """Return deduplicated requests for ``routes`` that no previous run has processed."""
    processed_ids_df = find_logged_keys(
        commit["request_log"],
        requests_df.filter(matches_route(*routes)).select("request_id"),
    )
    return deduplicate_requests(requests_df, *routes).join(
        processed_ids_df, "request_id", "left_anti"
    )


def get_new_and_accepted_requests(commit: Commit, *routes: str) -> DataFrame:
    """Return new requests for ``routes``, plus previously accepted requests flagged as ``seen``.

    A late-arriving edit must not overwrite a newer one that has already been applied.
    """
    request_log_df = commit["request_log"]
    requests_df = deduplicate_requests(commit["api_requests"], *routes)
    eligible_df = requests_df.join(
        request_log_df.filter(~is_accepted()), "request_id", "left_anti"
    )
    return flagged(
        eligible_df, request_log_df.select("request_id"), "seen", unique=True
    )


def build_quarantine_rows(
    checked: DataFrame, source: str, source_id: str, item: Column, content: Column
) -> DataFrame:
    """Project rows with a rejection ``reason`` onto the quarantine table schema."""
    columns = {
        "source": F.lit(source),
        "source_id": F.col(source_id),
        "item": item,
        "content": content,
    }
    return (
        checked.filter(~is_accepted()).withColumns(columns).select(*columns, "reason")
    )


def build_request_quarantine_rows(checked: DataFrame) -> DataFrame:
    """Build quarantine rows for rejected requests, including the raw body."""
    return build_quarantine_rows(
        checked, "api_requests", "request_id", F.lit(""), F.col("body")
    )


def build_verdict_quarantine_rows(verdicts: DataFrame) -> DataFrame:
    """Build quarantine rows for rejected verdicts within accepted requests, including the submitted values."""
    payload = F.to_json(
        F.struct("status", "final_revenue", "rescheduled_date", "notes")
    )
    return build_quarantine_rows(
        verdicts, "api_requests", "request_id", F.col("booking_text"), payload
    )


def record_processed_requests(
    commit: Commit, checked: DataFrame, *extra_quarantine_dfs: DataFrame
) -> None:
    """Log validated requests as processed, quarantine rejected ones, and summarize accepted and rejected counts."""
    commit.append("request_log", checked)
    commit.append(
        "quarantine",
        union_by_name(build_request_quarantine_rows(checked), *extra_quarantine_dfs),
    )
    commit.summarize(
        checked, accepted=F.count_if(is_accepted()), refused=F.count("reason")
    )
