"""Dead-letter jobs: record malformed feed lines and replay payments that now match an invoice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.operators.joins import fetch_by_keys, flagged, lookup_join, semi_join
from partnerledger.operators.payments import parse_events
from partnerledger.operators.rows import split, union_by_name
from partnerledger.sources.json_lines import (
    validate_lines,
    read_lines,
    count_validated_lines,
)
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.schemas import FEED_TABLES
from partnerledger.sources.scratch import materialize


def feed_audit_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every line of the JSON Lines feeds and upsert the malformed ones into ``feed_dead_letters``.

    Batch jobs and reports read only valid lines; streams dead-letter malformed lines from their own feed.
    A line is recorded once, however many jobs read it. Returns line and byte counts by feed and
    outcome, which is ``sound`` for valid lines and the fault otherwise.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    is_malformed = F.col("fault").isNotNull()
    if not (
        paths := {
            feed: path
            for feed in FEED_TABLES
            if (path := ledger.tables.json_path(feed))
        }
    ):
        raise FileNotFoundError(f"no feed in {data_dir} comes as JSON lines")
    with ledger.commit("feed_audit_run") as commit:
        validated_feeds = (
            validate_lines(read_lines(spark.read, path), feed)
            for feed, path in paths.items()
        )
        line_counts = materialize(
            count_validated_lines(union_by_name(*validated_feeds))
        )
        commit.merge("feed_dead_letters", line_counts.filter(is_malformed))
        commit.summarize(
            line_counts,
            lines=F.sum("line_count"),
            broken=F.sum(is_malformed.cast("int") * F.col("line_count")),
        )
    by_outcome = line_counts.groupBy(
        "feed", F.coalesce("fault", F.lit("sound")).alias("outcome")
    )
    return by_outcome.agg(
        *(F.sum(name).alias(name) for name in ("line_count", "byte_count"))
    )


def payment_replay_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay payments that the webhook streams dead-lettered because no invoice matched their external id.

    A payment can arrive before the provider receipt that supplies that id. Once an invoice matches, the payment
    is applied like a new one and removed from the dead-letter tables. Returns each dead-lettered external id
    with its delivery count, as one ``applied`` row per matching invoice or one ``still_unknown`` row.
    """
    is_unknown_invoice = F.col("reason") == "unknown_invoice"
    is_applied = F.col("invoice_id").isNotNull()
    with Ledger(spark, data_dir, out_dir).commit("payment_replay_run") as commit:
        dead_letters = {
            "payment_dead_letters": parse_events(commit["payment_dead_letters"]),
            "webhook_dead_letters": commit["webhook_dead_letters"],
        }
        by_id = (
            union_by_name(*dead_letters.values())
            .filter(is_unknown_invoice)
            .groupBy("external_invoice_id")
        )
        pending = materialize(
            by_id.agg(
                F.count("*").alias("deliveries"),
                F.max("received_at").alias("received_at"),
            )
        )
        matched = apply_payments(commit, pending)
        for table, df in dead_letters.items():
            payments, others = split(df, is_unknown_invoice)
            flagged_payments = flagged(
                payments, matched.select("external_invoice_id").distinct(), "reached"
            )
            commit.replace(
                table, union_by_name(others, flagged_payments.filter("NOT reached"))
            )
        _adjust_line_counts(commit, matched)
        outcomes = lookup_join(pending, matched, "external_invoice_id", "left")
        commit.summarize(
            outcomes,
            applied=F.count_if(is_applied),
            still_unknown=F.count_if(~is_applied),
        )
    return outcomes.select(
        "external_invoice_id",
        "invoice_id",
        F.when(is_applied, "applied").otherwise("still_unknown").alias("outcome"),
        F.col("deliveries").alias("delivery_count"),
        F.col("received_at").alias("last_received_at"),
    )


def apply_payments(commit: Commit, payments: DataFrame) -> DataFrame:
    """Upsert payments newer than the last one applied to their invoice. Returns the ids of all matched invoices."""
    latest = payments.groupBy("external_invoice_id").agg(
        F.max("received_at").alias("received_at")
    )
    invoices = fetch_by_keys(commit["invoices"], payments.select("external_invoice_id"))
    matched = paid = materialize(lookup_join(invoices, latest, "external_invoice_id"))
    if commit.before.layout("webhook_payments").folders:
        existing = fetch_by_keys(
            commit["webhook_payments"], matched.select("invoice_id")
        )
        joined = matched.join(
            existing.withColumnRenamed("received_at", "known_at"), "invoice_id", "left"
        )
        paid = joined.filter("known_at IS NULL OR known_at < received_at")
    paid_at = F.col("received_at")
    commit.merge(
        "invoices",
        paid.withColumns(
            {"status": F.lit("paid"), "paid_date": paid_at, "updated_at": paid_at}
        ),
    )
    commit.merge("webhook_payments", paid)
    return matched.select("external_invoice_id", "invoice_id")


def _adjust_line_counts(commit: Commit, matched: DataFrame) -> None:
    """Move line counts for matched ids from unknown to applied, appending offsetting rows to avoid a rewrite."""
    unknown_lines = commit["webhook_lines"].filter("outcome = 'unknown_invoice'")
    aggs = (
        F.sum("line_count").alias("line_count"),
        F.max("received_at").alias("received_at"),
    )
    net_counts = (
        unknown_lines.groupBy("outcome", "external_invoice_id", "event_id")
        .agg(*aggs)
        .filter("line_count > 0")
    )
    to_reverse = semi_join(net_counts, matched.select("external_invoice_id").distinct())
    applied = lookup_join(net_counts, matched, "external_invoice_id").withColumn(
        "outcome", F.lit("applied")
    )
    commit.append(
        "webhook_lines",
        union_by_name(
            to_reverse.withColumn("line_count", -F.col("line_count")), applied
        ),
    )
