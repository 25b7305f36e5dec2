"""Map invoices to the bookings they bill.

There are two invoice formats. A legacy invoice references a single booking directly; a consolidated
invoice has a billing cycle and line items. Querying only one format misses most of the billing.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.money import round_to_cents
from partnerledger.operators.joins import (
    lookup_join,
    semi_join,
    sparse_lookup_join,
    with_partner_contact,
)
from partnerledger.operators.rows import union_by_name


def get_booking_charges(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return one row per invoice and billed booking, with ``billed_via``, ``billed_amount`` and the invoice columns.

    If an invoice references a booking both directly and through a line item, the line item takes precedence.
    """
    links = union_by_name(
        line_items.select(
            "invoice_id", "booking_id", "line_item_id", "line_item_amount"
        ),
        invoices.filter(F.col("booking_id").isNotNull()).select(
            "invoice_id", "booking_id"
        ),
    )
    pairs = links.groupBy("invoice_id", "booking_id").agg(
        F.min_by("line_item_amount", "line_item_id").alias("on_line")
    )
    charge_columns = {
        "billed_via": F.when(F.col("on_line").isNull(), "single").otherwise(
            "line_item"
        ),
        "billed_amount": F.coalesce("on_line", "amount"),
    }
    return (
        lookup_join(pairs, invoices.drop("booking_id"), "invoice_id")
        .withColumns(charge_columns)
        .drop("on_line")
    )


def get_billed_booking_ids(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return the distinct ``booking_id`` values billed by the given invoices."""
    line_booking_ids = semi_join(line_items, invoices.select("invoice_id")).select(
        "booking_id"
    )
    return line_booking_ids.union(
        invoices.select("booking_id").filter(F.col("booking_id").isNotNull())
    ).distinct()


def exclude_failed_invoices(invoices: DataFrame) -> DataFrame:
    """Filter out failed invoices, which never reached the partner and so are not payable."""
    return invoices.filter(rules.status_is_not("failed"))


def aggregate_line_totals(line_items: DataFrame) -> DataFrame:
    """Aggregate line items to one row per invoice."""
    return line_items.groupBy("invoice_id").agg(
        F.count("*").alias("line_count"),
        round_to_cents(F.sum("line_item_amount")).alias("lines_total"),
        round_to_cents(F.sum("revenue")).alias("lines_revenue"),
        F.min("service_date").alias("first_service_date"),
    )


def enrich_invoices(
    invoices: DataFrame,
    partners: DataFrame,
    bookings: DataFrame,
    line_items: DataFrame,
    today: date,
) -> DataFrame:
    """Enrich invoices with their booking details or line item totals, dropping those with no matching partner."""
    details = bookings.select(
        "booking_id", "guest_name", "service_date", "final_net_revenue"
    )
    enriched = sparse_lookup_join(invoices, details, "booking_id").join(
        aggregate_line_totals(line_items), "invoice_id", "left"
    )
    has_booking = F.col("booking_id").isNotNull()
    return with_partner_contact(enriched, partners).select(
        "invoice_id",
        "partner_id",
        "partner_name",
        "partner_email",
        "billing_cycle",
        "amount",
        "status",
        "due_date",
        "created_at",
        "guest_name",
        F.when(has_booking, F.col("service_date"))
        .otherwise(F.col("first_service_date"))
        .alias("service_date"),
        F.when(has_booking, F.col("final_net_revenue"))
        .otherwise(F.col("lines_revenue"))
        .alias("revenue"),
        rules.days_overdue(today).alias("days_overdue"),
    )
