"""Invoice reports and a preview of the next billing run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import next_month
from partnerledger.functions.money import (
    LINE_AMOUNT,
    round_to_cents,
    null_to_zero,
    sum_if,
)
from partnerledger.functions.rules import status_is
from partnerledger.functions.text import all_matching_labels, contains_ignore_case
from partnerledger.operators.attempts import build_attempt_history
from partnerledger.operators.billing import determine_bill_outcomes, price_bookings
from partnerledger.operators.charges import enrich_invoices
from partnerledger.operators.documents import LINE_ORDER
from partnerledger.operators.joins import (
    fetch_by_keys,
    flagged,
    semi_join,
    sparse_lookup_join,
    with_partner_contact,
)
from partnerledger.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    paginate,
    concat_pages,
)
from partnerledger.operators.rows import union_by_name, apply_optional_filters
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.tables import open_tables


def commission_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all billable bookings, priced at their partner's percentage or flat rate."""
    tables = open_tables(spark, data_dir)
    billable = tables["bookings"].filter(rules.is_billable(today, policy))
    return price_bookings(billable, tables["partners"], policy).drop("commission")


def billable_partners(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Preview today's billing outcome for each partner with billable bookings, numbered in name order.

    This is a dry run, so bookings with missing revenue can be fixed before they cause a bill to fail.
    """
    tables = open_tables(spark, data_dir)
    priced = price_bookings(
        tables["bookings"].filter(rules.is_billable(today, policy)),
        tables["partners"],
        policy,
    )
    bills = with_partner_contact(
        determine_bill_outcomes(priced, tables["invoices"], next_month(today)),
        tables["partners"],
    )
    preview = bills.select(
        "partner_id",
        "partner_name",
        "billing_cycle",
        "outcome",
        "line_count",
        "unpriced_count",
        "amount",
    )
    return with_global_row_number(
        preview, ["partner_name", "partner_id"], "sort_position"
    ).rows


def invoice_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    partner_id: int | None = None
) -> DataFrame:
    """List invoices with days overdue and status badge, numbered newest first and optionally filtered by partner."""
    invoices = apply_optional_filters(
        open_tables(spark, data_dir)["invoices"], partner_id=partner_id
    ).select(
        "invoice_id",
        "partner_id",
        "amount",
        "status",
        "due_date",
        "created_at",
        rules.days_overdue(today).alias("days_overdue"),
        rules.invoice_badge_class(today).alias("badge"),
    )
    return with_global_row_number(
        invoices,
        [F.desc_nulls_first("created_at"), F.desc("invoice_id")],
        "sort_position",
    ).rows


def invoice_details(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    status: str | None = None,
    partner_id: int | None = None
) -> DataFrame:
    """Return single-booking and consolidated invoices with partner, stay, revenue and badge.

    Optionally filtered by ``status`` and ``partner_id``.
    """
    tables = open_tables(spark, data_dir)
    invoices = apply_optional_filters(
        tables["invoices"], status=status, partner_id=partner_id
    )
    details = enrich_invoices(
        invoices,
        tables["partners"],
        tables["bookings"],
        tables["invoice_line_items"],
        today,
    )
    return details.withColumn("badge", rules.invoice_badge_class(today))


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consolidated invoice with its line item count and distinct guest names.

    Line items are filtered to these invoices and deduplicated by invoice and guest before names are aggregated.
    """
    tables = open_tables(spark, data_dir)
    consolidated = tables["invoices"].filter(rules.is_consolidated())
    lines = tables["invoice_line_items"]
    line_counts = lines.groupBy("invoice_id").count()
    guests = semi_join(
        lines.select("invoice_id", "guest_name"), consolidated.select("invoice_id")
    ).distinct()
    guest_names = concat_pages(
        paginate(
            guests,
            ["invoice_id"],
            ["guest_name"],
            F.col("guest_name"),
            sizes=line_counts,
        )
    )
    enriched = consolidated.join(line_counts, "invoice_id", "left").join(
        guest_names, "invoice_id", "left"
    )
    return with_partner_contact(enriched, tables["partners"]).select(
        "invoice_id",
        "partner_id",
        "partner_name",
        "partner_email",
        "billing_cycle",
        F.col("amount").alias("total_amount"),
        "status",
        "due_date",
        "sent_date",
        "paid_date",
        "external_invoice_id",
        F.coalesce("count", F.lit(0)).alias("line_item_count"),
        F.array_join("items", ", ").alias("guest_names"),
    )


def invoice_search(
    spark: SparkSession, data_dir: str, *, search: str = "VEL", today: date = TODAY
) -> DataFrame:
    """Return invoices whose partner name or any guest name matches ``search``, one row per matching status filter."""
    tables = open_tables(spark, data_dir)
    guest_filter = contains_ignore_case("guest_name", search)
    booking_matches = (
        tables["bookings"]
        .filter(guest_filter)
        .select("booking_id", F.lit(True).alias("own_guest"))
    )
    line_matches = (
        tables["invoice_line_items"]
        .filter(guest_filter)
        .select("invoice_id")
        .distinct()
    )
    invoices = sparse_lookup_join(tables["invoices"], booking_matches, "booking_id")
    invoices = flagged(invoices, line_matches, "line_guest", unique=True)
    partners = tables["partners"].select(
        "partner_id",
        "partner_name",
        contains_ignore_case("partner_name", search).alias("partner_match"),
    )
    candidates = invoices.join(partners, "partner_id").withColumn(
        "guest_match", F.col("own_guest").isNotNull() | F.col("line_guest")
    )
    filter_labels = all_matching_labels(
        all=F.lit(True),
        pending=status_is("pending"),
        sent=status_is("sent"),
        paid=status_is("paid"),
        overdue=rules.days_overdue(today) > 0,
    )
    return candidates.filter("partner_match OR guest_match").select(
        F.explode(filter_labels).alias("filter_name"),
        "invoice_id",
        "partner_name",
        "amount",
        "partner_match",
        "guest_match",
    )


def invoice_line_view(
    spark: SparkSession,
    data_dir: str,
    *,
    invoice_id: int | None = None,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return invoice line items. An invoice without any gets a single line estimated from the standard rate.

    The optional ``invoice_id`` filter is pushed down to the invoice and line item scans, and that
    invoice's booking ID to the bookings scan.
    """
    tables = open_tables(spark, data_dir)
    invoices, lines = (
        apply_optional_filters(tables[name], invoice_id=invoice_id)
        for name in ("invoices", "invoice_line_items")
    )
    bookings = (
        tables["bookings"]
        if invoice_id is None
        else fetch_by_keys(tables["bookings"], invoices.select("booking_id"))
    )
    display_columns = (
        "guest_name",
        "service_date",
        "revenue",
        "commission_type",
        "line_item_amount",
    )
    stored_lines = semi_join(
        lines.select("invoice_id", "booking_id", "line_item_id", *display_columns),
        invoices.select("invoice_id"),
    )
    numbered = with_group_row_number(
        stored_lines, ["invoice_id"], LINE_ORDER, "line_number"
    )
    booking_details = bookings.select("booking_id", "guest_name", "service_date")
    invoices_without_lines = invoices.join(
        lines.select("invoice_id").distinct(), "invoice_id", "left_anti"
    )
    estimated_lines = sparse_lookup_join(
        invoices_without_lines, booking_details, "booking_id"
    ).select(
        "invoice_id",
        F.lit(1).alias("line_number"),
        F.coalesce("guest_name", F.lit("Consolidated Items")).alias("guest_name"),
        "service_date",
        round_to_cents(F.col("amount") * 100 / policy.standard_rate, LINE_AMOUNT).alias(
            "revenue"
        ),
        F.lit("percentage").alias("commission_type"),
        F.col("amount").alias("line_item_amount"),
        F.lit(True).alias("estimated"),
    )
    return union_by_name(
        numbered.select(
            "invoice_id",
            "line_number",
            *display_columns,
            F.lit(False).alias("estimated"),
        ),
        estimated_lines,
    )


def invoice_attempts(
    spark: SparkSession, data_dir: str, *, invoice_id: int | None = None
) -> DataFrame:
    """Return each invoice delivery attempt with its outcome and messages, optionally filtered by invoice.

    The document, notice and payment link email keys are null unless a ledger has queued those
    messages. An attempt superseded by a retry is marked ``failed`` and has ``given_up_at`` set.
    """
    tables = open_tables(spark, data_dir)
    invoices, retries = (
        apply_optional_filters(tables[name], invoice_id=invoice_id)
        for name in ("invoices", "invoice_retries")
    )
    return build_attempt_history(invoices, retries, tables["outbox_log"])


def invoice_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each partner's commission overdue beyond the grace period, split into aging buckets."""
    tables = open_tables(spark, data_dir)
    days_overdue = rules.days_overdue(today)
    aging_buckets = {
        "amount_8_30": days_overdue <= 30,
        "amount_31_60": days_overdue.between(31, 60),
        "amount_61_90": days_overdue.between(61, 90),
        "amount_over_90": days_overdue > 90,
    }
    overdue_totals = (
        tables["invoices"]
        .filter(rules.payment_is_overdue(today, policy))
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("overdue_count"),
            round_to_cents(F.sum("amount")).alias("overdue_amount"),
            F.max(days_overdue).alias("oldest_days"),
            *(
                null_to_zero(sum_if(condition, "amount")).alias(name)
                for name, condition in aging_buckets.items()
            ),
        )
    )
    return (
        tables["partners"]
        .select("partner_id", "partner_name")
        .join(overdue_totals, "partner_id")
    )
