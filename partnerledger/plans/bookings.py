"""Booking lists for the dashboard, plus reports on duplicates, reschedule chains and distinct guests."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import month_start
from partnerledger.functions.rules import status_is
from partnerledger.functions.text import guest_key
from partnerledger.operators.charges import get_billed_booking_ids, get_booking_charges
from partnerledger.operators.graphs import chain_ends
from partnerledger.operators.joins import (
    lookup_join,
    semi_join,
    filter_by_keys,
    with_partner_contact,
)
from partnerledger.operators.monthly_report import BOOKING_ORDER, format_booking_cells
from partnerledger.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
)
from partnerledger.operators.rows import apply_optional_filters
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.scratch import materialize
from partnerledger.sources.tables import open_tables

STAY_CONTACT_COLUMNS = (
    "booking_id",
    "partner_id",
    "partner_name",
    "partner_email",
    "guest_name",
    "service_date",
)
STAY_DEDUP_KEY = ["partner_id", "service_date", "guest_key"]

# 2**14 registers give the guest HyperLogLog sketches a standard error of 0.8 percent.
SKETCH_BITS = 14


def upcoming_bookings(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, days_ahead: int = 30
) -> DataFrame:
    """Return bookings scheduled in the next ``days_ahead`` days, with partner contact details."""
    tables = open_tables(spark, data_dir)
    upcoming = tables["bookings"].filter(
        rules.is_upcoming(today)
        & (F.col("service_date") <= today + timedelta(days_ahead))
    )
    days_until = F.datediff("service_date", F.lit(today)).alias("days_until")
    return with_partner_contact(upcoming, tables["partners"]).select(
        *STAY_CONTACT_COLUMNS, "expected_net_revenue", days_until
    )


def bookings_needing_verification(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return bookings that have reached their service date but whose outcome the partner has not confirmed."""
    tables = open_tables(spark, data_dir)
    unverified = tables["bookings"].filter(rules.needs_verification(today))
    days_since = F.datediff(F.lit(today), "service_date").alias("days_since")
    return with_partner_contact(unverified, tables["partners"]).select(
        *STAY_CONTACT_COLUMNS, "expected_net_revenue", days_since
    )


def bookings_awaiting_invoice(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return completed bookings that are not on any invoice, regardless of their ``invoiced`` flag."""
    tables = open_tables(spark, data_dir)
    billed_ids = get_billed_booking_ids(
        tables["invoices"], tables["invoice_line_items"]
    )
    unbilled = (
        tables["bookings"]
        .filter(status_is("completed"))
        .join(billed_ids, "booking_id", "left_anti")
    )
    billable_from = F.date_add("service_date", policy.billing_wait_days)
    return with_partner_contact(unbilled, tables["partners"]).select(
        *STAY_CONTACT_COLUMNS,
        "final_net_revenue",
        billable_from.alias("billable_from"),
        (billable_from <= today).alias("billable_now"),
    )


def invoiced_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed bookings joined to each of their invoices, whether per-booking or consolidated."""
    tables = open_tables(spark, data_dir)
    charges = get_booking_charges(
        tables["invoices"], tables["invoice_line_items"]
    ).drop("partner_id")
    completed_bookings = (
        tables["bookings"]
        .filter(status_is("completed"))
        .select("booking_id", "partner_id", "guest_name", "service_date")
    )
    return with_partner_contact(
        lookup_join(charges, completed_bookings, "booking_id"), tables["partners"]
    ).select(
        "booking_id",
        "invoice_id",
        "partner_id",
        "partner_name",
        "guest_name",
        "service_date",
        "billed_via",
        "billed_amount",
        F.col("amount").alias("invoice_amount"),
        F.col("status").alias("invoice_status"),
        "due_date",
        "paid_date",
    )


def booking_lifecycle_list(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    partner_id: int | None = None
) -> DataFrame:
    """List bookings with stage and display revenue, numbered by descending service date, optionally for one partner."""
    bookings = apply_optional_filters(
        open_tables(spark, data_dir)["bookings"], partner_id=partner_id
    ).select(
        "booking_id",
        "partner_id",
        "guest_name",
        "service_date",
        rules.booking_stage(today).alias("stage"),
        rules.display_revenue().alias("display_revenue"),
    )
    return with_global_row_number(
        bookings, [F.desc("service_date"), F.desc("booking_id")], "sort_position"
    ).rows


def report_booking_lines(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return numbered, formatted and HTML-escaped rows for the two booking tables in each partner's monthly report."""
    tables = open_tables(spark, data_dir)
    scheduled = semi_join(
        tables["bookings"].filter(status_is("scheduled")),
        tables["partners"].select("partner_id"),
    )
    display_columns = ("guest_name", "service_date", "expected_net_revenue")
    cells = format_booking_cells(F.struct(*display_columns), today)
    report_rows = scheduled.select(
        "booking_id",
        "partner_id",
        *display_columns,
        cells.pop("status_text").alias("status_text"),
    )
    numbered = with_group_row_number(
        report_rows, ["partner_id", "status_text"], BOOKING_ORDER, "sort_position"
    )
    return numbered.withColumns(cells).select(
        "booking_id", "partner_id", "status_text", "sort_position", *cells
    )


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate bookings with the ID of the earliest reported one, ignoring guest name case and whitespace.

    Most stays are reported once. Counting by hash filters those out cheaply; the rest are compared on the full key.
    """
    keyed_bookings = _with_stay_keys(open_tables(spark, data_dir)["bookings"])
    duplicate_hashes = materialize(
        keyed_bookings.groupBy("stay_hash")
        .count()
        .filter("count > 1")
        .select("stay_hash")
    )
    candidate_columns = (
        "booking_id",
        *STAY_DEDUP_KEY,
        "reported_date",
        "status",
        "expected_net_revenue",
    )
    candidates = materialize(
        semi_join(keyed_bookings, duplicate_hashes).select(*candidate_columns)
    )
    original_id = F.min_by(
        "booking_id",
        F.struct(F.col("reported_date").isNull(), "reported_date", "booking_id"),
    )
    groups = candidates.groupBy(*STAY_DEDUP_KEY).agg(
        original_id.alias("original_booking_id"), F.count("*").alias("group_size")
    )
    duplicates = lookup_join(candidates, groups, STAY_DEDUP_KEY).filter(
        "booking_id != original_booking_id"
    )
    return duplicates.select(
        "booking_id",
        "original_booking_id",
        *STAY_DEDUP_KEY,
        "group_size",
        "status",
        "expected_net_revenue",
    )


def reschedule_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rescheduled booking to the final booking in its reschedule chain, at any depth.

    A rescheduled stay is reported as a new booking with the same partner and guest and a later date.
    If multiple bookings match, the chain follows the lowest booking ID.
    """
    bookings = open_tables(spark, data_dir)["bookings"]
    keyed_bookings = _with_stay_keys(bookings)
    rescheduled = materialize(
        keyed_bookings.filter(status_is("rescheduled")).select(
            "booking_id", *STAY_DEDUP_KEY, "rescheduled_date"
        )
    )
    rebooking_keys = rescheduled.filter("rescheduled_date > service_date").select(
        F.col("booking_id").alias("node"),
        "partner_id",
        F.col("rescheduled_date").alias("service_date"),
        "guest_key",
    )
    candidates = filter_by_keys(
        keyed_bookings,
        rebooking_keys.select(F.xxhash64(*STAY_DEDUP_KEY).alias("stay_hash")),
    )
    rebookings = materialize(
        candidates.groupBy(*STAY_DEDUP_KEY).agg(F.min("booking_id").alias("target"))
    )
    resolved_chains = chain_ends(
        lookup_join(rebooking_keys, rebookings, STAY_DEDUP_KEY)
    ).withColumnRenamed("node", "booking_id")
    target_details = bookings.select(
        F.col("booking_id").alias("target"),
        F.struct("status", "service_date").alias("final"),
    )
    final_date = F.coalesce("final.service_date", "service_date")
    return rescheduled.join(
        lookup_join(resolved_chains, target_details, "target"), "booking_id", "left"
    ).select(
        "booking_id",
        "partner_id",
        F.coalesce("target", "booking_id").alias("final_booking_id"),
        F.when(F.col("target").isNull(), "rescheduled")
        .otherwise(F.col("final.status"))
        .alias("final_status"),
        final_date.alias("final_service_date"),
        F.coalesce("hops", F.lit(0)).alias("hops"),
        F.datediff(final_date, "service_date").alias("days_moved"),
    )


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests for completed bookings, per month and over a rolling 12-month window.

    Bookings are scanned once to build one HyperLogLog sketch per month; rolling counts merge those sketches.
    """
    completed_bookings = open_tables(spark, data_dir)["bookings"].filter(
        status_is("completed")
    )
    monthly_sketches = completed_bookings.groupBy(
        month_start("service_date").alias("month")
    ).agg(
        F.count("*").alias("bookings"),
        F.hll_sketch_agg(guest_key(), SKETCH_BITS).alias("guests"),
    )
    exploded_sketches = monthly_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(11)))
    )
    is_source_month = F.col("age") == 0
    metrics = exploded_sketches.groupBy(
        F.add_months("month", "age").alias("service_month")
    ).agg(
        F.max(F.when(is_source_month, F.col("bookings"))).alias("booking_count"),
        F.max(F.when(is_source_month, F.hll_sketch_estimate("guests"))).alias(
            "guests_month"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guests_12_months"),
    )
    return metrics.filter(F.col("booking_count").isNotNull())


def _with_stay_keys(bookings: DataFrame) -> DataFrame:
    """Add ``guest_key`` and ``stay_hash``, a hash of the deduplication key that is cheap to shuffle."""
    return bookings.withColumn("guest_key", guest_key()).withColumn(
        "stay_hash", F.xxhash64(*STAY_DEDUP_KEY)
    )
