"""Build notifications for the admin inbox. Each function adds the notification columns to its input rows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import moment
from partnerledger.functions.text import format_template
from partnerledger.operators.joins import anti_join, with_partner_contact
from partnerledger.operators.rows import union_by_name
from partnerledger.policy import Policy

# Notification templates as (type, title, message). The inbox categorizes new invoices under invoice_paid.
INVOICE_CREATED = (
    "invoice_paid",
    "Invoice Created",
    "Consolidated invoice for {partner_name} created with {line_count} line items (${amount})",
)
INVOICE_PAID = (
    "invoice_paid",
    "Invoice Paid",
    "Invoice #{invoice_id} has been paid (${amount})",
)
BOOKING_REPORTED = (
    "new_booking",
    "New Booking Reported",
    "{guest_name} - {service_date} - ${expected_net_revenue}",
)
FORM_OVERDUE = (
    "verification_overdue",
    "Verification Form Overdue",
    "{partner_name} has not submitted their verification form ({grace_days}+ days overdue)",
)
PAYMENT_OVERDUE = (
    "payment_overdue",
    "Payment Overdue",
    "{partner_name} has an overdue payment of ${amount} (Invoice #{invoice_id})",
)


def build_invoice_created_notifications(invoices: DataFrame) -> DataFrame:
    """Build notifications for new invoices. Requires the ``partner_name`` and ``line_count`` columns."""
    return _with_notification_columns(
        invoices, INVOICE_CREATED, related_invoice_id=F.col("invoice_id")
    )


def invoice_paid(invoices: DataFrame) -> DataFrame:
    """Build notifications for paid invoices, using ``paid_date`` as ``created_at``."""
    return _with_notification_columns(
        invoices,
        INVOICE_PAID,
        related_invoice_id=F.col("invoice_id"),
        created_at=F.col("paid_date"),
    )


def build_booking_reported_notifications(bookings: DataFrame) -> DataFrame:
    """Build notifications for new bookings, keeping each booking's creation timestamp."""
    return _with_notification_columns(
        bookings, BOOKING_REPORTED, related_booking_id=F.col("booking_id")
    )


def build_overdue_alerts(
    forms: DataFrame,
    invoices: DataFrame,
    partners: DataFrame,
    notifications: DataFrame,
    today: date,
    policy: Policy,
) -> DataFrame:
    """Build one alert per partner with an overdue form and per overdue invoice, skipping those alerted recently."""
    recent_notifications = notifications.filter(
        F.col("created_at") > moment(today - timedelta(policy.alert_quiet_days))
    )

    def exclude_recently_alerted(
        df: DataFrame, template: tuple[str, str, str], key: str
    ) -> DataFrame:
        alerted_keys = recent_notifications.filter(
            F.col("notification_type") == template[0]
        ).select(F.col(f"related_{key}").alias(key))
        return with_partner_contact(anti_join(df, alerted_keys.distinct()), partners)

    overdue_form_partners = (
        forms.filter(rules.form_is_overdue(today, policy))
        .select("partner_id")
        .distinct()
    )
    overdue_form_partners = overdue_form_partners.withColumn(
        "grace_days", F.lit(policy.form_grace_days)
    )
    overdue_invoices = invoices.filter(rules.payment_is_overdue(today, policy)).select(
        "invoice_id", "partner_id", "amount"
    )
    alerts = union_by_name(
        _with_notification_columns(
            exclude_recently_alerted(overdue_form_partners, FORM_OVERDUE, "partner_id"),
            FORM_OVERDUE,
        ),
        _with_notification_columns(
            exclude_recently_alerted(overdue_invoices, PAYMENT_OVERDUE, "invoice_id"),
            PAYMENT_OVERDUE,
            related_invoice_id=F.col("invoice_id"),
        ),
    )
    return alerts.select(
        "notification_type",
        "related_partner_id",
        "related_invoice_id",
        "title",
        "message",
        "is_read",
    )


def _with_notification_columns(
    df: DataFrame, template: tuple[str, str, str], **columns: Column
) -> DataFrame:
    notification_type, title, message = template
    base_columns = {
        "notification_type": F.lit(notification_type),
        "title": F.lit(title),
        "message": format_template(message),
        "related_partner_id": F.col("partner_id"),
        "is_read": F.lit(False),
    }
    return df.withColumns(base_columns | columns)
