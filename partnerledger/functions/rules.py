"""The programme's business rules, each defined once as an expression over the stored tables' columns."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from partnerledger.functions.dates import add_months, hours_interval, moment
from partnerledger.functions.money import RATE, percent_of
from partnerledger.functions.text import first_matching_label
from partnerledger.policy import Policy
from partnerledger.sources.schemas import VERDICT_STATUSES


def status_is(*statuses: str) -> Column:
    """Check whether the status exactly matches one of ``statuses``. A null status returns null."""
    return F.col("status").isin(*statuses)


def status_is_not(status: str) -> Column:
    """Check whether the status differs from ``status``. A null status returns true."""
    return ~F.col("status").eqNullSafe(status)


def is_upcoming(today: date) -> Column:
    """Check whether a booking is scheduled with a future service date."""
    return status_is("scheduled") & (F.col("service_date") > today)


def needs_verification(today: date) -> Column:
    """Check whether a booking is still scheduled on or after its service date."""
    return status_is("scheduled") & (F.col("service_date") <= today)


def billable_if_completed(today: date, policy: Policy) -> Column:
    """Check whether a booking is flagged as not invoiced and its billing waiting period has elapsed."""
    return ~F.col("invoiced") & (
        F.col("service_date") <= today - timedelta(policy.billing_wait_days)
    )


def is_billable(today: date, policy: Policy) -> Column:
    """Check whether a booking is completed and eligible for the next billing run."""
    return status_is("completed") & billable_if_completed(today, policy)


def booking_stage(today: date) -> Column:
    """Return the booking status, splitting ``scheduled`` into ``upcoming`` and ``needs_verification``."""
    scheduled_stage = first_matching_label(
        upcoming=is_upcoming(today), needs_verification=needs_verification(today)
    )
    return scheduled_stage.when(
        status_is(*VERDICT_STATUSES), F.col("status")
    ).otherwise("unknown")


def display_revenue() -> Column:
    """Return the final revenue, falling back to the expected revenue if it is null or zero."""
    final_revenue = F.col("final_net_revenue")
    return F.when(final_revenue != 0, final_revenue).otherwise(
        F.col("expected_net_revenue")
    )


def pays_flat_rate() -> Column:
    """Check whether a partner is on a flat rate with a non-null amount. Otherwise it is billed by percentage."""
    return (
        F.col("commission_type").eqNullSafe("flat_rate")
        & F.col("flat_rate_amount").isNotNull()
    )


def effective_rate(policy: Policy) -> Column:
    """Return the row's commission rate, or the standard rate if it is null. Zero is a valid rate."""
    return F.coalesce("commission_rate", F.lit(policy.standard_rate).cast(RATE))


def commission(
    revenue: Column, policy: Policy, booking_count: Column | int = 1
) -> Column:
    """Calculate the unrounded commission for ``booking_count`` bookings with total ``revenue``.

    The result is linear in both, so bookings can be aggregated per partner before joining the commission terms.
    """
    flat_commission = F.col("flat_rate_amount") * booking_count
    return F.when(pays_flat_rate(), flat_commission).otherwise(
        percent_of(revenue, effective_rate(policy))
    )


def board_commission(revenue: Column, policy: Policy, booking_count: Column) -> Column:
    """Calculate the commission for the status board, treating a null flat-rate amount as zero."""
    flat_commission = (
        F.coalesce("flat_rate_amount", F.lit(0).cast("decimal(10,2)")) * booking_count
    )
    return F.when(F.col("commission_type") == "flat_rate", flat_commission).otherwise(
        percent_of(revenue, effective_rate(policy))
    )


def due_date(issued_at: Column, policy: Policy) -> Column:
    """Calculate an invoice's due date from its issue time and the payment term."""
    return F.to_date(issued_at + hours_interval(policy.payment_term_hours))


def is_consolidated() -> Column:
    """Check whether an invoice covers a whole billing cycle, unlike legacy single-booking invoices."""
    return F.col("billing_cycle").isNotNull()


def is_outstanding() -> Column:
    """Check whether an invoice is awaiting payment (pending or sent)."""
    return status_is("pending", "sent")


def days_overdue(today: date) -> Column:
    """Return the number of days an outstanding invoice is past due, or 0 if it is not overdue."""
    is_past_due = is_outstanding() & (F.col("due_date") < today)
    return F.when(is_past_due, F.datediff(F.lit(today), "due_date")).otherwise(0)


def payment_is_overdue(today: date, policy: Policy) -> Column:
    """Check whether an outstanding invoice is past its due date plus the grace period."""
    return is_outstanding() & (
        F.col("due_date") < today - timedelta(policy.payment_grace_days)
    )


def invoice_badge_class(today: date) -> Column:
    """Return the colour class for an invoice's dashboard badge."""
    badge = first_matching_label(
        danger=days_overdue(today) > 0,
        success=status_is("paid"),
        info=status_is("sent"),
    )
    return badge.otherwise("warning")


def in_form_window(today: date, months_back: int = 3, months_ahead: int = 12) -> Column:
    """Check whether a booking is within the date range shown on an open form, regardless of status."""
    return F.col("service_date").between(
        add_months(today, -months_back), add_months(today, months_ahead)
    )


def form_is_overdue(today: date, policy: Policy) -> Column:
    """Check whether a form is still unanswered after the grace period."""
    return status_is("sent") & (
        F.col("sent_date") < moment(today - timedelta(policy.form_grace_days))
    )


def form_deadline(policy: Policy) -> Column:
    """Return a form's submission deadline: ``policy.deadline_day`` of the month after its report month."""
    return F.date_add(F.last_day("report_month"), policy.deadline_day)
