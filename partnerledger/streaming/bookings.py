"""Streaming jobs for requests that add or change bookings."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.money import null_to_zero
from partnerledger.jobs.intake import take_portal_bookings
from partnerledger.operators.booking_requests import validate_booking_edits
from partnerledger.operators.figures import booking_measures
from partnerledger.operators.joins import fetch_by_keys, filter_by_keys
from partnerledger.operators.merging import apply_edits, get_effective_edits
from partnerledger.operators.requests import REQUEST_ORDER, is_accepted, matches_route
from partnerledger.operators.rows import named, split, union_by_name
from partnerledger.policy import TODAY
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize
from partnerledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_changes_since,
    file_searched_tables,
    read_feed_stream,
    run_stream,
)

METRIC_INPUT_COLUMNS = ("service_date", "status", "final_net_revenue")
COUNT_COLUMNS = (
    "booking_count",
    "upcoming_count",
    "needs_verification_count",
    "completed_count",
)
BOOKINGS_SEEN_MARKER = "booking_stats_stream bookings seen"


def portal_booking_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest bookings that partners report through a form's link, creating an inbox entry for each.

    Each request is processed once, even if logged late or repeatedly. Returns all requests processed so far.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    requests = read_feed_stream(ledger, "api_requests", pace).filter(
        matches_route("portal_booking")
    )
    file_searched_tables(ledger, pace, "verification_forms")
    run_stream(
        ledger,
        "portal_booking_stream",
        requests,
        take_portal_bookings,
        pace,
        "api_requests",
    )
    return ledger["portal_requests"]


def booking_stats_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update per-partner booking metrics as edits and deletions arrive, and return them.

    Metrics are fully recomputed on startup, since they depend on ``today``, and after another
    job has rewritten bookings. Otherwise updates are incremental: for bookings edited in the batch, or
    added or changed by other jobs, the previous contribution is subtracted and the current one added.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    with ledger.commit("booking_stats_recount") as commit:
        get_changes_since(commit, BOOKINGS_SEEN_MARKER, "bookings")
        commit.replace(
            "partner_booking_stats",
            _compute_booking_metrics(
                commit["bookings"], commit["booking_edits"], today
            ),
        )
    requests = read_feed_stream(ledger, "api_requests", pace).filter(
        matches_route("booking_update", "booking_delete")
    )
    accepted = validate_booking_edits(
        requests.filter(F.col("booking_id").isNotNull())
    ).filter(is_accepted())
    edits = accepted.select(
        "booking_id", "deleted", *REQUEST_ORDER, *METRIC_INPUT_COLUMNS
    )
    run_stream(
        ledger,
        "booking_stats_stream",
        edits,
        partial(_revise_figures, today=today),
        pace,
        "api_requests",
    )
    return ledger["partner_booking_stats"]


def _revise_figures(commit: Commit, edits: DataFrame, today: date) -> None:
    """Upsert the effective edit for each edited booking and apply the delta to its partner's metrics."""
    edited_ids = edits.select("booking_id")
    changes = get_changes_since(commit, BOOKINGS_SEEN_MARKER, "bookings")
    affected_ids = edited_ids.union(changes.keys) if changes else edited_ids
    previous_edits = fetch_by_keys(commit["booking_edits"], affected_ids)
    current_edits = get_effective_edits(
        union_by_name(previous_edits, edits), "booking_id"
    )
    commit.merge("booking_edits", current_edits)
    if not changes:
        all_edits = get_effective_edits(
            union_by_name(commit["booking_edits"], edits), "booking_id"
        )
        commit.replace(
            "partner_booking_stats",
            _compute_booking_metrics(commit["bookings"], all_edits, today),
        )
        return

    booking_versions = union_by_name(
        commit["bookings"].withColumn("now", F.lit(True)), changes.before
    )
    booking_versions = booking_versions.select(
        "booking_id", "partner_id", *METRIC_INPUT_COLUMNS, "updated_at", "now"
    )
    affected_versions = materialize(fetch_by_keys(booking_versions, affected_ids))
    current_bookings, previous_bookings = split(affected_versions, F.col("now"))
    negated_metrics = {
        name: -F.col(name) for name in (*COUNT_COLUMNS, "completed_revenue")
    }
    contributions = union_by_name(
        filter_by_keys(
            commit["partner_booking_stats"], affected_versions.select("partner_id")
        ),
        _compute_booking_metrics(previous_bookings, previous_edits, today).withColumns(
            negated_metrics
        ),
        _compute_booking_metrics(current_bookings, current_edits, today),
    )
    agg_exprs = {name: F.sum(name) for name in COUNT_COLUMNS} | {
        "completed_revenue": null_to_zero(F.sum("completed_revenue"))
    }
    updated_stats = materialize(
        contributions.groupBy("partner_id").agg(*named(agg_exprs))
    )
    to_upsert, to_delete = split(updated_stats, F.col("booking_count") > 0)
    commit.merge("partner_booking_stats", to_upsert, remove=to_delete)


def _compute_booking_metrics(
    bookings: DataFrame, edits: DataFrame, today: date
) -> DataFrame:
    """Apply ``edits`` to ``bookings`` and aggregate the metrics by partner."""
    measures = booking_measures(today) | {"booking_count": F.count("*")}
    agg_exprs = {name: measures[name] for name in COUNT_COLUMNS} | {
        "completed_revenue": null_to_zero(measures["completed_revenue"])
    }
    return (
        apply_edits(bookings, edits, "booking_id", METRIC_INPUT_COLUMNS)
        .groupBy("partner_id")
        .agg(*named(agg_exprs))
    )
