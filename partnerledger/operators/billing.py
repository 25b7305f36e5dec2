"""Price bookings and determine which partners to invoice."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.money import LINE_AMOUNT, round_to_cents
from partnerledger.functions.text import first_matching_label
from partnerledger.operators.joins import flagged, detach_key_partitioning
from partnerledger.policy import Policy

COMMISSION_TERM_COLUMNS = ("commission_type", "commission_rate", "flat_rate_amount")


def with_commission_terms(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Add the partner's commission terms, dropping rows with no matching partner."""
    return df.join(
        partners.select("partner_id", *COMMISSION_TERM_COLUMNS), "partner_id"
    )


def price_bookings(
    bookings: DataFrame, partners: DataFrame, policy: Policy
) -> DataFrame:
    """Return one candidate line item per booking, with the applicable terms and the unrounded ``commission``."""
    is_flat_rate = rules.pays_flat_rate()
    commission = rules.commission(F.col("final_net_revenue"), policy)
    return with_commission_terms(bookings, partners).select(
        "booking_id",
        "partner_id",
        "guest_name",
        "service_date",
        F.col("final_net_revenue").alias("revenue"),
        F.when(is_flat_rate, "flat_rate")
        .otherwise("percentage")
        .alias("commission_type"),
        F.when(~is_flat_rate, rules.effective_rate(policy)).alias("commission_rate"),
        F.when(is_flat_rate, F.col("flat_rate_amount")).alias("flat_rate_amount"),
        round_to_cents(commission, LINE_AMOUNT).alias("line_item_amount"),
        commission.alias("commission"),
    )


def get_invoiced_partners(invoices: DataFrame, billing_cycle: date) -> DataFrame:
    """Return the partners already invoiced for this billing cycle, regardless of invoice status."""
    return (
        invoices.filter(F.col("billing_cycle") == billing_cycle)
        .select("partner_id")
        .distinct()
    )


def aggregate_bills(line_items: DataFrame) -> DataFrame:
    """Aggregate priced bookings into one bill per partner.

    ``amount`` is rounded after summing, while ``lines_total`` sums rounded lines, so they may differ by cents.
    """
    return (
        detach_key_partitioning(line_items, ["partner_id"])
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("revenue").isNull()).alias("unpriced_count"),
            round_to_cents(F.sum("commission")).alias("amount"),
            round_to_cents(F.sum("line_item_amount")).alias("lines_total"),
        )
    )


def determine_bill_outcomes(
    line_items: DataFrame, invoices: DataFrame, billing_cycle: date
) -> DataFrame:
    """Return each partner's bill with its ``outcome``. Any booking with null revenue fails the whole bill."""
    bills = flagged(
        aggregate_bills(line_items),
        get_invoiced_partners(invoices, billing_cycle),
        "has_invoice",
        unique=True,
    )
    outcome = first_matching_label(
        exists=F.col("has_invoice"), failed=F.col("unpriced_count") > 0
    ).otherwise("created")
    return bills.select(
        "partner_id",
        F.lit(billing_cycle).alias("billing_cycle"),
        outcome.alias("outcome"),
        "line_count",
        "unpriced_count",
        *(
            F.when(outcome == "created", F.col(name)).alias(name)
            for name in ("amount", "lines_total")
        ),
    )
