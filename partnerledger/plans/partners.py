"""Partner-level summary and detail reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import month_start, previous_month
from partnerledger.functions.money import null_to_zero, sum_if
from partnerledger.functions.rules import status_is
from partnerledger.functions.text import (
    all_matching_labels,
    format_template,
    contains_ignore_case,
)
from partnerledger.operators.billing import COMMISSION_TERM_COLUMNS
from partnerledger.operators.figures import compute_partner_metrics, build_status_board
from partnerledger.operators.graphs import component_roots
from partnerledger.operators.joins import lookup_join, semi_join, with_partner_contact
from partnerledger.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    with_run_number,
)
from partnerledger.operators.rows import (
    last_per_key,
    union_by_name,
    apply_optional_filters,
)
from partnerledger.operators.traffic import COUNT_COLUMNS
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.scratch import materialize
from partnerledger.sources.tables import open_tables

CONTACT_COLUMNS = ("partner_name", "partner_email")


def partner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all partners with their commission terms, numbered in name order."""
    partners = open_tables(spark, data_dir)["partners"].select(
        "partner_id", *CONTACT_COLUMNS, "contact_info", *COMMISSION_TERM_COLUMNS
    )
    numbered = with_global_row_number(
        partners, ["partner_name", "partner_id"], "sort_position"
    ).rows
    return numbered.select(
        "partner_id",
        "sort_position",
        *CONTACT_COLUMNS,
        "contact_info",
        *COMMISSION_TERM_COLUMNS,
    )


def partner_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    partner_id: int | None = None
) -> DataFrame:
    """Return booking counts by outcome, revenue, and paid and outstanding commission for one or all partners."""
    tables = open_tables(spark, data_dir)
    filtered_tables = (
        apply_optional_filters(tables[name], partner_id=partner_id)
        for name in ("partners", "bookings", "invoices")
    )
    return compute_partner_metrics(*filtered_tables, today, DEFAULT_POLICY).select(
        "partner_id",
        *CONTACT_COLUMNS,
        F.col("upcoming_count").alias("upcoming_bookings"),
        F.col("completed_count").alias("completed_bookings"),
        F.col("canceled_count").alias("canceled_bookings"),
        F.col("completed_revenue").alias("total_revenue"),
        F.col("paid_count").alias("paid_invoices"),
        F.col("paid_amount").alias("total_commission_paid"),
        F.col("outstanding_count").alias("outstanding_invoices"),
        F.col("outstanding_amount").alias("outstanding_commission"),
    )


def partner_status_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str = "LO",
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return partners whose name or email matches ``search``, one row per matching status board filter."""
    tables = open_tables(spark, data_dir)
    matched_partners = tables["partners"].filter(
        contains_ignore_case("partner_name", search)
        | contains_ignore_case("partner_email", search)
    )
    unverified_bookings = tables["bookings"].filter(rules.needs_verification(today))
    outstanding_invoices = tables["invoices"].filter(rules.is_outstanding())
    filter_labels = all_matching_labels(
        all=F.lit(True),
        verification_overdue=F.col("verification_overdue"),
        payment_overdue=F.col("overdue_invoices") > 0,
        all_paid_up=F.col("outstanding_invoices") == 0,
        needs_verification=F.col("needs_verification") > 0,
    )
    status_board = build_status_board(
        matched_partners,
        tables["verification_forms"],
        unverified_bookings,
        outstanding_invoices,
        today,
        policy,
    )
    return status_board.select(
        F.explode(filter_labels).alias("filter_name"), "partner_id", *CONTACT_COLUMNS
    )


def partner_profile(
    spark: SparkSession, data_dir: str, *, partner_id: int | None = None
) -> DataFrame:
    """Return each partner's detail page as rows: its terms, bookings and invoices, numbered newest first per section.

    Using rows instead of nested arrays keeps even a large partner's data distributed across the cluster.
    """
    tables = open_tables(spark, data_dir)
    terms = tables["partners"].select(
        "partner_id",
        F.lit("partner").alias("section"),
        F.col("partner_id").alias("entry_id"),
        F.col("partner_name").alias("label"),
        F.col("created_at").alias("entry_time"),
        F.coalesce("commission_type", F.lit("percentage")).alias("state"),
        F.col("flat_rate_amount").alias("amount"),
    )
    bookings = tables["bookings"].select(
        "partner_id",
        F.lit("booking").alias("section"),
        F.col("booking_id").alias("entry_id"),
        F.col("guest_name").alias("label"),
        F.col("service_date").cast("timestamp_ntz").alias("entry_time"),
        F.col("status").alias("state"),
        rules.display_revenue().alias("amount"),
    )
    invoices = tables["invoices"].select(
        "partner_id",
        F.lit("invoice").alias("section"),
        F.col("invoice_id").alias("entry_id"),
        format_template("#{invoice_id}").alias("label"),
        F.col("created_at").alias("entry_time"),
        F.col("status").alias("state"),
        "amount",
    )
    entries = apply_optional_filters(
        union_by_name(terms, bookings, invoices), partner_id=partner_id
    )
    matched_entries = semi_join(entries, tables["partners"].select("partner_id"))
    newest_first = [F.desc_nulls_first("entry_time"), F.desc("entry_id")]
    numbered = with_group_row_number(
        matched_entries,
        ["partner_id", "section"],
        newest_first,
        "sort_position",
        "section_size",
    )
    return numbered.withColumn("entry_date", F.to_date("entry_time")).select(
        "partner_id",
        "section",
        "entry_id",
        "sort_position",
        "section_size",
        "label",
        "entry_date",
        "state",
        "amount",
    )


def traffic_month_report(
    spark: SparkSession, data_dir: str, *, report_month: date = previous_month(TODAY)
) -> DataFrame:
    """Return one month's traffic and leads per partner, numbered in name order."""
    tables = open_tables(spark, data_dir)
    monthly_traffic = tables["monthly_traffic_reports"].filter(
        F.col("report_month") == report_month.replace(day=1)
    )
    latest_reports = with_partner_contact(
        last_per_key(monthly_traffic, ["partner_id"], ["report_id"]), tables["partners"]
    )
    numbered = with_global_row_number(
        latest_reports.select(
            "partner_id", *CONTACT_COLUMNS, "report_month", *COUNT_COLUMNS
        ),
        ["partner_name", "partner_id"],
        "sort_position",
    )
    return numbered.rows.select(
        "partner_id", "sort_position", *CONTACT_COLUMNS, "report_month", *COUNT_COLUMNS
    )


def partner_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly funnel: visitors, leads, bookings reported that month, and their revenue."""
    tables = open_tables(spark, data_dir)
    traffic = tables["monthly_traffic_reports"].select(
        "partner_id", month_start("report_month").alias("funnel_month"), *COUNT_COLUMNS
    )
    reported_bookings = (
        tables["bookings"]
        .filter(F.col("reported_date").isNotNull())
        .select(
            "partner_id",
            month_start("reported_date").alias("funnel_month"),
            F.lit(True).alias("booked"),
            "status",
            "final_net_revenue",
        )
    )
    monthly_totals = (
        union_by_name(traffic, reported_bookings)
        .groupBy("partner_id", "funnel_month")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS),
            F.count("booked").alias("booking_count"),
            F.count_if(status_is("completed")).alias("completed_count"),
            null_to_zero(sum_if(status_is("completed"), "final_net_revenue")).alias(
                "completed_revenue"
            ),
        )
    )
    conversion_rates = {
        "lead_rate": F.try_divide("warm_leads_sent", "traffic_delivered"),
        "booking_rate": F.try_divide("booking_count", "warm_leads_sent"),
    }
    return semi_join(
        monthly_totals, tables["partners"].select("partner_id")
    ).withColumns(conversion_rates)


def partner_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each partner's commission terms were unchanged.

    The partners table stores only the current terms, but each line item has a snapshot of those at billing time.
    """
    tables = open_tables(spark, data_dir)
    invoice_cycles = (
        tables["invoices"]
        .filter(rules.is_consolidated())
        .select("invoice_id", "partner_id", "billing_cycle")
    )
    lines = lookup_join(
        tables["invoice_line_items"].select(
            "invoice_id", "line_item_id", *COMMISSION_TERM_COLUMNS
        ),
        invoice_cycles,
        "invoice_id",
    )
    lines_with_period = with_run_number(
        lines,
        ["partner_id"],
        ["billing_cycle", "line_item_id"],
        COMMISSION_TERM_COLUMNS,
        "period_number",
    )
    periods = materialize(
        lines_with_period.groupBy(
            "partner_id", "period_number", *COMMISSION_TERM_COLUMNS
        ).agg(
            F.min("billing_cycle").alias("first_cycle"),
            F.max("billing_cycle").alias("last_cycle"),
            F.count("*").alias("line_count"),
        )
    )
    latest_periods = periods.groupBy("partner_id").agg(
        F.max("period_number").alias("latest")
    )
    is_current = (F.col("period_number") == F.col("latest")).alias("is_current")
    return lookup_join(periods, latest_periods, "partner_id").select(
        *periods.columns, is_current
    )


def duplicate_partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate partner accounts by shared email or contact info, and total each group's outstanding balance.

    Each account gets an edge only to the lowest partner ID sharing a value, which avoids all-pairs edges.
    """
    tables = open_tables(spark, data_dir)
    partners = tables["partners"]
    match_columns = ("partner_email", "contact_info")
    normalized = partners.select(
        F.col("partner_id").alias("node"),
        *(F.trim(F.lower(name)).alias(name) for name in match_columns),
    )
    match_keys = normalized.unpivot("node", match_columns, "kind", "value").filter(
        "value != ''"
    )
    key_stats = match_keys.groupBy("kind", "value").agg(
        F.min("node").alias("root"), F.count("*").alias("accounts")
    )
    edges = lookup_join(
        match_keys, key_stats.filter("accounts > 1"), ["kind", "value"]
    ).filter("node != root")
    roots = component_roots(edges).withColumnRenamed("node", "partner_id")
    balances = (
        tables["invoices"]
        .filter(rules.is_outstanding())
        .groupBy("partner_id")
        .agg(F.sum("amount").alias("owed"))
    )
    members = partners.join(roots, "partner_id", "left").select(
        "partner_id", F.coalesce("root", "partner_id").alias("group_id")
    )
    groups = (
        members.join(balances, "partner_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            null_to_zero(F.sum("owed")).alias("group_outstanding"),
        )
    )
    return lookup_join(members, groups, "group_id").select(
        "partner_id", "group_id", "group_size", "group_outstanding"
    )
