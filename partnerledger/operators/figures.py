"""Booking and invoice metrics, overall or per partner.

Each table is aggregated to one row per partner before joining. Joining first would fan out to
every combination of a partner's bookings and invoices, which is slow and inflates the sums.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.money import round_to_cents, sum_if
from partnerledger.functions.rules import status_is
from partnerledger.operators.rows import last_per_key, named
from partnerledger.policy import Policy


def booking_measures(today: date) -> dict[str, Column]:
    """Return booking aggregate expressions keyed by name. Sums with no values are null."""
    return {
        "upcoming_count": F.count_if(rules.is_upcoming(today)),
        "needs_verification_count": F.count_if(rules.needs_verification(today)),
        "completed_count": F.count_if(status_is("completed")),
        "canceled_count": F.count_if(status_is("canceled")),
        "rescheduled_count": F.count_if(status_is("rescheduled")),
        "upcoming_revenue": sum_if(rules.is_upcoming(today), "expected_net_revenue"),
        "completed_revenue": sum_if(status_is("completed"), "final_net_revenue"),
    }


def invoice_measures() -> dict[str, Column]:
    """Return invoice aggregate expressions keyed by name. Sums with no values are null."""
    return {
        "pending_count": F.count_if(status_is("pending")),
        "sent_count": F.count_if(status_is("sent")),
        "paid_count": F.count_if(status_is("paid")),
        "outstanding_count": F.count_if(rules.is_outstanding()),
        "paid_amount": sum_if(status_is("paid"), "amount"),
        "outstanding_amount": sum_if(rules.is_outstanding(), "amount"),
    }


def aggregate_completed_bookings(
    bookings: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Compute ``booking_count`` and ``total_revenue`` for the completed bookings in each group."""
    grouped = bookings.filter(status_is("completed")).groupBy(*group_by)
    return grouped.agg(
        F.count("*").alias("booking_count"),
        round_to_cents(F.sum("final_net_revenue")).alias("total_revenue"),
    )


def compute_partner_metrics(
    partners: DataFrame,
    bookings: DataFrame,
    invoices: DataFrame,
    today: date,
    policy: Policy,
) -> DataFrame:
    """Return every partner with its booking and invoice metrics. Missing counts are 0; missing sums stay null."""
    is_overdue = rules.payment_is_overdue(today, policy)
    booking_metrics = bookings.groupBy("partner_id").agg(
        *named(booking_measures(today))
    )
    invoice_metrics = invoices.groupBy("partner_id").agg(
        *named(invoice_measures()),
        F.count_if(is_overdue).alias("overdue_count"),
        sum_if(is_overdue, "amount").alias("overdue_amount"),
    )
    metrics = partners.join(booking_metrics, "partner_id", "left").join(
        invoice_metrics, "partner_id", "left"
    )
    return metrics.withColumns(
        {
            name: F.coalesce(name, F.lit(0))
            for name in metrics.columns
            if name.endswith("_count")
        }
    )


def get_latest_forms(forms: DataFrame, today: date, policy: Policy) -> DataFrame:
    """Return each partner's form for its latest report month, with an ``overdue`` flag."""
    form_statuses = forms.select(
        "partner_id", "report_month", "form_id", "status", "sent_date", "submitted_date"
    )
    latest = last_per_key(form_statuses, ["partner_id"], ["report_month", "form_id"])
    return latest.withColumn(
        "overdue", rules.form_is_overdue(today, policy).eqNullSafe(True)
    )


def build_status_board(
    partners: DataFrame,
    forms: DataFrame,
    bookings: DataFrame,
    invoices: DataFrame,
    today: date,
    policy: Policy,
) -> DataFrame:
    """Return one row per partner with its latest form, open bookings, unpaid invoices, revenue and commission."""
    metrics = compute_partner_metrics(partners, bookings, invoices, today, policy)
    commission_owed = rules.board_commission(
        F.col("completed_revenue"), policy, F.col("completed_count")
    )
    return metrics.join(
        get_latest_forms(forms, today, policy), "partner_id", "left"
    ).select(
        "partner_id",
        "partner_name",
        "partner_email",
        F.col("status").alias("verification_status"),
        F.col("sent_date").alias("last_report_sent"),
        F.col("submitted_date").alias("last_report_submitted"),
        F.coalesce("overdue", F.lit(False)).alias("verification_overdue"),
        F.col("upcoming_count").alias("upcoming_bookings"),
        F.col("needs_verification_count").alias("needs_verification"),
        F.col("completed_count").alias("completed_bookings"),
        F.col("completed_revenue").alias("total_revenue"),
        F.col("outstanding_count").alias("outstanding_invoices"),
        F.col("overdue_count").alias("overdue_invoices"),
        "overdue_amount",
        F.col("paid_amount").alias("total_commission_paid"),
        round_to_cents(commission_owed).alias("total_owed"),
    )
