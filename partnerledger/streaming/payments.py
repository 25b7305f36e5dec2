"""Streaming jobs for the payment provider's webhook deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.dates import hours_interval
from partnerledger.functions.text import first_matching_label
from partnerledger.jobs.dead_letters import apply_payments
from partnerledger.operators.joins import (
    find_logged_keys,
    flagged,
    anti_join,
    lookup_join,
)
from partnerledger.operators.payments import (
    PAID_EVENT,
    is_payment,
    parse_delivery_lines,
    parse_events,
)
from partnerledger.operators.rows import split, union_by_name
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize
from partnerledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_line_stream,
    file_searched_tables,
    read_feed_stream,
    reset_inherited_counts,
    run_stream,
)

DAILY_COUNT_KEY = ("event_day", "event_type")
LINE_OUTCOME_COLUMNS = ("outcome", "external_invoice_id", "invoice_id")


def payment_webhook_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Mark invoices as paid as webhook deliveries arrive. The latest delivery determines the paid date.

    Malformed payloads and unmatched payments are written to ``payment_dead_letters``, which
    ``payment_replay_run`` reads. Returns the final state of every invoice and whether a payment matched it.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    deliveries = parse_events(read_feed_stream(ledger, "payment_events", pace))
    relevant_deliveries = deliveries.filter(
        ~F.col("readable") | (F.col("event_type") == PAID_EVENT)
    )
    file_searched_tables(ledger, pace, "invoices")
    reset_inherited_counts(ledger, "payment_webhook_stream", "payment_dead_letters")
    run_stream(
        ledger,
        "payment_webhook_stream",
        relevant_deliveries,
        _apply_payments,
        pace,
        "payment_events",
    )
    invoices = flagged(
        ledger["invoices"],
        ledger["webhook_payments"].select("invoice_id"),
        "has_payment",
        unique=True,
    )
    return invoices.select(
        "invoice_id", "partner_id", "amount", "status", "paid_date", "has_payment"
    )


def webhook_json_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    json_dir: str,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Mark invoices as paid from JSON Lines files arriving in ``json_dir``, and record every line's outcome.

    Each line has the form ``{"event_id": ..., "received_at": ..., "payload": <the provider's event>}``. Its outcome is
    ``broken`` (malformed), ``ignored`` (not a payment), ``unknown_invoice`` (unmatched), or ``applied`` as in
    ``payment_webhook_stream``. A missing or invalid ``received_at`` falls back to the time the file was written.
    Malformed lines and unmatched payments are stored verbatim in ``webhook_dead_letters``.

    Returns cumulative line and distinct event counts by outcome, external id and invoice, with the paid date.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    lines = parse_delivery_lines(read_line_stream(spark, json_dir, pace))
    timestamped_lines = lines.withColumn(
        "received_at", F.coalesce("received_at", "written_at")
    ).drop("written_at")
    file_searched_tables(ledger, pace, "invoices")
    reset_inherited_counts(
        ledger, "webhook_json_stream", "webhook_lines", "webhook_dead_letters"
    )
    run_stream(
        ledger, "webhook_json_stream", timestamped_lines, _process_lines_batch, pace
    )
    agg_exprs = (
        F.sum("line_count").alias("line_count"),
        F.max("received_at").alias("received_at"),
    )
    events = (
        ledger["webhook_lines"]
        .groupBy(*LINE_OUTCOME_COLUMNS, "event_id")
        .agg(*agg_exprs)
        .filter("line_count > 0")
    )
    return events.groupBy(*LINE_OUTCOME_COLUMNS).agg(
        F.sum("line_count").alias("line_count"),
        F.count("event_id").alias("event_count"),
        F.max(F.when(F.col("outcome") == "applied", F.col("received_at"))).alias(
            "paid_date"
        ),
    )


def payment_event_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Count deliveries, distinct events and deliveries over an hour late, by event date and type.

    A delivery updates its event date's counts no matter how late it arrives. Returns the table of daily counts.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    deliveries = parse_events(read_feed_stream(ledger, "payment_events", pace)).select(
        F.to_date("event_time").alias("event_day"),
        F.coalesce("event_type", F.lit("unreadable")).alias("event_type"),
        "event_id",
        "received_at",
        (F.col("received_at") > F.col("event_time") + hours_interval(1)).alias("late"),
    )
    reset_inherited_counts(
        ledger,
        "payment_event_windows_stream",
        "payment_event_days",
        "payment_events_seen",
    )
    run_stream(
        ledger,
        "payment_event_windows_stream",
        deliveries,
        _update_delivery_counts,
        pace,
        "payment_events",
    )
    return ledger["payment_event_days"]


def _process_lines_batch(commit: Commit, lines: DataFrame) -> None:
    """Apply a batch's payments, count its lines by outcome, and dead-letter malformed and unmatched lines."""
    payments, non_payments = split(lines, F.col("outcome").isNull())
    joined_payments = lookup_join(
        payments, apply_payments(commit, payments), "external_invoice_id", "left"
    )
    outcome = F.when(F.col("invoice_id").isNull(), "unknown_invoice").otherwise(
        "applied"
    )
    classified_lines = union_by_name(
        non_payments, joined_payments.withColumn("outcome", outcome)
    )
    agg_exprs = (
        F.count("*").alias("line_count"),
        F.max("received_at").alias("received_at"),
    )
    commit.append(
        "webhook_lines",
        classified_lines.groupBy(*LINE_OUTCOME_COLUMNS, "event_id").agg(*agg_exprs),
    )
    dead_letters = classified_lines.filter(
        F.col("outcome").isin("broken", "unknown_invoice")
    )
    commit.append(
        "webhook_dead_letters", dead_letters.withColumnRenamed("outcome", "reason")
    )


def _apply_payments(commit: Commit, deliveries: DataFrame) -> None:
    """Apply a batch's payments and dead-letter deliveries that match no invoice."""
    matched_invoices = apply_payments(commit, deliveries.filter(is_payment()))
    unmatched_deliveries = anti_join(
        deliveries, matched_invoices.select("external_invoice_id").distinct()
    )
    reason = first_matching_label(
        unreadable=~F.col("readable"), missing_id=F.col("external_invoice_id").isNull()
    )
    commit.append(
        "payment_dead_letters",
        unmatched_deliveries.withColumn("reason", reason.otherwise("unknown_invoice")),
    )


def _update_delivery_counts(commit: Commit, deliveries: DataFrame) -> None:
    """Add a batch to the daily counts. Duplicate deliveries of an event are partially aggregated before the shuffle."""
    events = deliveries.groupBy(*DAILY_COUNT_KEY, "event_id").agg(
        F.count("*").alias("delivery_count"),
        F.count_if("late").alias("late_count"),
        F.max("received_at").alias("last_received_at"),
    )
    seen_keys = find_logged_keys(
        commit["payment_events_seen"], deliveries.select(*DAILY_COUNT_KEY, "event_id")
    )
    events = materialize(flagged(events, seen_keys, "seen"))
    commit.append("payment_events_seen", events.filter(~F.col("seen")))
    combined_counts = union_by_name(
        commit["payment_event_days"],
        events.withColumn("event_count", (~F.col("seen")).cast("bigint")),
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in ("delivery_count", "event_count", "late_count")
    )
    commit.replace(
        "payment_event_days",
        combined_counts.groupBy(*DAILY_COUNT_KEY).agg(
            *agg_exprs, F.max("last_received_at").alias("last_received_at")
        ),
    )
