"""Reports on revenue, commission and receivables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import add_months, month_start
from partnerledger.functions.money import (
    round_to_cents,
    null_to_zero,
    percent_of,
    sum_if,
)
from partnerledger.functions.rules import status_is
from partnerledger.functions.text import all_matching_labels
from partnerledger.operators.billing import COMMISSION_TERM_COLUMNS
from partnerledger.operators.figures import aggregate_completed_bookings
from partnerledger.operators.joins import lookup_join, semi_join
from partnerledger.operators.ordering import with_running_totals, top
from partnerledger.operators.rows import named, apply_optional_filters
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.schemas import VERDICT_STATUSES
from partnerledger.sources.tables import open_tables

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    months: int = 12,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the revenue trend for completed bookings by service month, with commission at the standard rate."""
    recent_bookings = open_tables(spark, data_dir)["bookings"].filter(
        F.col("service_date") >= add_months(today, -months)
    )
    return aggregate_completed_bookings(
        recent_bookings, month_start("service_date").alias("service_month")
    ).withColumns(
        {
            "service_month": F.date_format("service_month", "yyyy-MM"),
            "commission_revenue": round_to_cents(
                percent_of(F.col("total_revenue"), policy.standard_rate)
            ),
        }
    )


def financial_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    months: int = 12,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the revenue trend totals and average revenue per booking as a single row with no nulls."""
    recent_bookings = open_tables(spark, data_dir)["bookings"].filter(
        F.col("service_date") >= add_months(today, -months)
    )
    return aggregate_completed_bookings(recent_bookings).select(
        F.col("booking_count").alias("total_bookings"),
        null_to_zero("total_revenue").alias("total_revenue"),
        null_to_zero(percent_of(F.col("total_revenue"), policy.standard_rate)).alias(
            "total_commission"
        ),
        null_to_zero(F.try_divide("total_revenue", "booking_count")).alias(
            "avg_revenue_per_booking"
        ),
    )


def top_partners(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top partners by completed booking revenue, with commission at each partner's rate.

    Partners whose completed bookings all have null revenue rank first, to make the missing data visible.
    """
    tables = open_tables(spark, data_dir)
    totals = aggregate_completed_bookings(tables["bookings"], "partner_id").join(
        tables["partners"], "partner_id"
    )
    commission_earned = round_to_cents(
        percent_of(F.col("total_revenue"), F.col("commission_rate"))
    ).alias("commission_earned")
    ranked = top(totals, [F.desc_nulls_first("total_revenue"), "partner_id"], count)
    return ranked.select(
        "partner_id",
        "sort_position",
        "partner_name",
        "booking_count",
        "total_revenue",
        commission_earned,
    )


def payment_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and total amount for each status."""
    by_status = open_tables(spark, data_dir)["invoices"].groupBy("status")
    return by_status.agg(
        F.count("*").alias("invoice_count"),
        round_to_cents(F.sum("amount")).alias("total_amount"),
    )


def revenue_variance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confirmed and expected revenue by partner and month, with subtotals, to identify downward revisions.

    The cube runs on partner-month aggregates to avoid expanding every booking into four grouping sets.
    """
    expected_revenue = F.col("expected_net_revenue")
    final_revenue = F.col("final_net_revenue")
    measures = {
        "booking_count": F.count("*"),
        "expected_revenue": F.sum(expected_revenue),
        "final_revenue": F.sum(final_revenue),
        "revenue_change": F.sum(final_revenue) - F.sum(expected_revenue),
        "lowered_count": F.count_if(final_revenue < expected_revenue),
        "raised_count": F.count_if(final_revenue > expected_revenue),
    }
    confirmed_bookings = open_tables(spark, data_dir)["bookings"].filter(
        status_is("completed") & final_revenue.isNotNull()
    )
    partner_month_totals = confirmed_bookings.groupBy(
        "partner_id", month_start("service_date").alias("service_month")
    ).agg(*named(measures))
    grain = F.lit(["partner_month", "partner", "month", "total"])[
        F.grouping_id()
    ].alias("grain")
    totals = [
        (F.sum(name) if name.endswith("_count") else round_to_cents(F.sum(name))).alias(
            name
        )
        for name in measures
    ]
    return (
        partner_month_totals.cube("partner_id", "service_month")
        .agg(grain, *totals)
        .select("grain", "partner_id", "service_month", *measures)
    )


def receivables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receivables by calendar month: opening balance, billed, collected, closing balance and open invoices.

    The unpartitioned windows only process one row per month.
    """
    entries = _build_account_entries(open_tables(spark, data_dir)["invoices"])
    is_charge = F.col("entry_kind") == "charge"
    monthly_activity = entries.groupBy(
        month_start(F.greatest("entry_time", "created_at")).alias("month")
    ).agg(
        null_to_zero(sum_if(is_charge, "amount")).alias("billed"),
        null_to_zero(sum_if(~is_charge, "amount")).alias("collected"),
        F.sum(F.when(is_charge, 1).otherwise(-1)).alias("opened"),
    )
    month_window = Window.orderBy("month")
    running_balances = monthly_activity.withColumns(
        {
            "closing_balance": round_to_cents(
                F.sum(F.col("billed") - F.col("collected")).over(month_window)
            ),
            "open_invoices": F.sum("opened").over(month_window),
            "quiet_until": F.coalesce(
                F.add_months(F.lead("month").over(month_window), -1), "month"
            ),
        }
    )
    forward_filled = running_balances.withColumn(
        "ledger_month",
        F.explode(F.sequence("month", "quiet_until", F.expr("INTERVAL 1 MONTH"))),
    )
    monthly_amounts = {
        name: null_to_zero(F.when(F.col("ledger_month") == F.col("month"), F.col(name)))
        for name in ("billed", "collected")
    }
    opening_balance = round_to_cents(
        F.col("closing_balance") - F.col("billed") + F.col("collected")
    ).alias("opening_balance")
    return forward_filled.withColumns(monthly_amounts).select(
        "ledger_month",
        opening_balance,
        "billed",
        "collected",
        "closing_balance",
        "open_invoices",
    )


def partner_statement(
    spark: SparkSession, data_dir: str, *, partner_id: int | None = None
) -> DataFrame:
    """Return each partner's charges and payments, numbered chronologically, with a running balance."""
    tables = open_tables(spark, data_dir)
    invoices = semi_join(
        apply_optional_filters(tables["invoices"], partner_id=partner_id),
        tables["partners"].select("partner_id"),
    )
    signed_amount = F.when(F.col("entry_kind") == "charge", F.col("amount")).otherwise(
        -F.col("amount")
    )
    entries = _build_account_entries(invoices).select(
        "invoice_id",
        "entry_kind",
        "partner_id",
        "entry_time",
        signed_amount.alias("entry_amount"),
    )
    sort_keys = ["entry_time", F.col("entry_kind") == "payment", "invoice_id"]
    statement = with_running_totals(
        entries,
        ["partner_id"],
        sort_keys,
        entry_number=F.lit(1),
        balance=F.col("entry_amount"),
    )
    return statement.select(
        "invoice_id",
        "entry_kind",
        "partner_id",
        "entry_number",
        "entry_time",
        "entry_amount",
        round_to_cents(F.col("balance")).alias("balance"),
    )


def commission_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast commission from upcoming bookings, weighted by each partner's historical completion rate.

    Partners with no history fall back to the overall completion rate.
    """
    tables = open_tables(spark, data_dir)
    bookings = tables["bookings"]
    outcome_counts = (
        bookings.filter(status_is(*VERDICT_STATUSES))
        .groupBy("partner_id")
        .agg(
            F.count_if(status_is("completed")).alias("completed"),
            F.count("*").alias("decided"),
        )
    )
    partner_stats = (
        tables["partners"]
        .select("partner_id", *COMMISSION_TERM_COLUMNS)
        .join(outcome_counts, "partner_id", "left")
    )
    overall_rate = partner_stats.agg(
        F.try_divide(F.sum("completed"), F.sum("decided"))
    ).scalar()
    completion_rate = F.coalesce(
        F.col("completed") / F.col("decided"), overall_rate, F.lit(1.0)
    )
    upcoming = bookings.filter(rules.is_upcoming(today))
    monthly_totals = upcoming.groupBy(
        "partner_id", month_start("service_date").alias("service_month")
    ).agg(
        F.count("*").alias("booking_count"),
        F.sum("expected_net_revenue").alias("revenue"),
    )
    full_commission = round_to_cents(
        rules.commission(F.col("revenue"), policy, F.col("booking_count"))
    )
    return lookup_join(
        monthly_totals,
        partner_stats.withColumn("completion_rate", completion_rate),
        "partner_id",
    ).select(
        "partner_id",
        "service_month",
        "booking_count",
        full_commission.alias("full_commission"),
        "completion_rate",
        (full_commission * F.col("completion_rate")).alias("expected_commission"),
    )


def approx_payment_delay_quantiles(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return approximate sent-to-paid delay quantiles in seconds and the count paid within terms, by month sent."""
    paid_invoices = open_tables(spark, data_dir)["invoices"].filter(
        status_is("paid") & (F.col("paid_date") >= F.col("sent_date"))
    )
    delay_seconds = F.expr("(paid_date - sent_date) div INTERVAL 1 SECOND")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        delay_seconds,
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return paid_invoices.groupBy(month_start("sent_date").alias("sent_month")).agg(
        F.count("*").alias("invoice_count"),
        F.count_if(delay_seconds <= policy.payment_term_hours * 3600).alias(
            "within_terms_count"
        ),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def _build_account_entries(invoices: DataFrame) -> DataFrame:
    """Build a charge entry per issued invoice and a payment entry per paid one, with ``entry_kind`` and ``entry_time``."""
    issued_invoices = invoices.filter(
        status_is("pending", "sent", "paid") & F.col("created_at").isNotNull()
    )
    entries = issued_invoices.withColumn(
        "entry_kind",
        F.explode(all_matching_labels(charge=F.lit(True), payment=status_is("paid"))),
    )
    return entries.withColumn(
        "entry_time",
        F.coalesce(
            F.when(F.col("entry_kind") == "payment", F.col("paid_date")), "created_at"
        ),
    )
