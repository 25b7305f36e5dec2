"""Reports on admin notifications, partner notes, email activity and reminder effectiveness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import hours_interval
from partnerledger.functions.money import null_to_zero
from partnerledger.functions.rules import status_is
from partnerledger.operators import notifications
from partnerledger.operators.charges import aggregate_line_totals
from partnerledger.operators.joins import lookup_join, semi_join, with_partner_contact
from partnerledger.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    top,
    top_per_group,
)
from partnerledger.operators.rows import union_by_name, apply_optional_filters
from partnerledger.sources.schemas import EMAIL_STATUSES
from partnerledger.sources.tables import open_tables


def notification_feed(
    spark: SparkSession, data_dir: str, *, newest: int = 100, newest_unread: int = 50
) -> DataFrame:
    """Return the latest notifications and the latest unread ones, with table-wide unread and total counts."""
    tables = open_tables(spark, data_dir)
    inbox = tables["notifications"].withColumnRenamed(
        "related_partner_id", "partner_id"
    )
    order = [F.desc_nulls_first("created_at"), F.desc("notification_id")]
    is_unread = ~F.col("is_read")
    feeds = union_by_name(
        top(inbox, order, newest).withColumn("feed", F.lit("all")),
        top(inbox.filter(is_unread), order, newest_unread).withColumn(
            "feed", F.lit("unread")
        ),
    )
    counts = inbox.agg(
        F.struct(
            F.count_if(is_unread).alias("unread_count"),
            F.count("*").alias("total_count"),
        )
    )
    enriched = feeds.join(
        tables["partners"].select("partner_id", "partner_name"), "partner_id", "left"
    )
    return enriched.withColumn("counts", counts.scalar()).select(
        "feed",
        "notification_id",
        "sort_position",
        "notification_type",
        "title",
        "message",
        "partner_name",
        "is_read",
        "created_at",
        "counts.*",
    )


def event_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the notifications for every created invoice, payment and reported booking from the source tables."""
    tables = open_tables(spark, data_dir)
    invoices = tables["invoices"]
    partners = tables["partners"]
    invoices_with_totals = invoices.filter(rules.is_consolidated()).join(
        aggregate_line_totals(tables["invoice_line_items"]), "invoice_id", "left"
    )
    created_invoices = with_partner_contact(
        invoices_with_totals.withColumn(
            "line_count", F.coalesce("line_count", F.lit(0))
        ),
        partners,
    )
    paid_invoices = semi_join(
        invoices.filter(status_is("paid")), partners.select("partner_id")
    )
    reported_bookings = semi_join(tables["bookings"], partners.select("partner_id"))
    events = union_by_name(
        notifications.build_invoice_created_notifications(created_invoices),
        notifications.invoice_paid(paid_invoices),
        notifications.build_booking_reported_notifications(reported_bookings),
    )
    source_id = F.coalesce("related_invoice_id", "related_booking_id").alias(
        "source_id"
    )
    return events.select(
        "title",
        source_id,
        "notification_type",
        "related_partner_id",
        "message",
        "created_at",
    )


def email_activity_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    newest: int = 100,
    newest_per_partner: int = 50,
    partner_id: int | None = None,
) -> DataFrame:
    """Return the latest email attempts, overall and per partner, optionally filtered by partner."""
    tables = open_tables(spark, data_dir)
    emails = apply_optional_filters(tables["email_activity_log"], partner_id=partner_id)
    order = [F.desc_nulls_first("sent_at"), F.desc("email_id")]
    partner_emails = emails.filter(F.col("partner_id").isNotNull())
    feeds = union_by_name(
        top(emails, order, newest).withColumn("feed", F.lit("all")),
        top_per_group(
            partner_emails, ["partner_id"], order, newest_per_partner
        ).withColumn("feed", F.lit("partner")),
    )
    return feeds.join(
        tables["partners"].select("partner_id", "partner_name"), "partner_id", "left"
    ).select(
        "feed",
        "email_id",
        "sort_position",
        "partner_id",
        "partner_name",
        "template_key",
        "recipient_email",
        "subject",
        "sent_at",
        "status",
    )


def partner_notes_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    newest: int = 50,
    partner_id: int | None = None,
) -> DataFrame:
    """Return internal notes for one or all partners, ranked per partner and among the ``newest`` notes overall."""
    tables = open_tables(spark, data_dir)
    notes = with_partner_contact(
        apply_optional_filters(tables["partner_notes"], partner_id=partner_id),
        tables["partners"],
    )
    order = [F.desc("created_at"), F.desc("note_id")]
    feed_positions = top(notes, order, newest, "feed_position").select(
        "note_id", "feed_position"
    )
    return (
        with_group_row_number(notes, ["partner_id"], order, "sort_position")
        .join(feed_positions, "note_id", "left")
        .select(
            "note_id",
            "partner_id",
            "partner_name",
            "note",
            "created_by",
            "created_at",
            "sort_position",
            "feed_position",
        )
    )


def template_catalog(
    spark: SparkSession, data_dir: str, *, template_key: str | None = None
) -> DataFrame:
    """Return one or all email templates, numbered in name order, with their sent, failed and bounced counts."""
    tables = open_tables(spark, data_dir)
    count_exprs = {"mail_count": F.count("*")} | {
        f"{status}_count": F.count_if(status_is(status)) for status in EMAIL_STATUSES
    }
    usage = (
        tables["email_activity_log"]
        .groupBy("template_key")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(F.when(status_is("sent"), F.col("sent_at"))).alias("last_sent_at"),
        )
    )
    display_columns = ("template_name", "is_active", "send_trigger")
    templates = tables["email_templates"].select(
        "template_id", "template_key", *display_columns
    )
    filtered_templates = apply_optional_filters(templates, template_key=template_key)
    numbered = with_global_row_number(
        filtered_templates, ["template_name", "template_id"], "sort_position"
    ).rows
    return numbered.join(usage, "template_key", "left").select(
        "template_key",
        F.col("sort_position").cast("int"),
        *display_columns,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_exprs),
        "last_sent_at",
    )


def reminder_effectiveness(
    spark: SparkSession, data_dir: str, *, credit_hours: int = 168
) -> DataFrame:
    """Aggregate payment reminders and attributed payments by template and per-invoice reminder number.

    A payment is attributed to the last reminder before it, if that was sent at most ``credit_hours`` earlier.
    """
    tables = open_tables(spark, data_dir)
    template_keys = (
        tables["email_templates"]
        .filter("send_trigger = 'payment_overdue'")
        .select("template_key")
        .distinct()
    )
    sent_emails = tables["email_activity_log"].filter(
        status_is("sent") & F.col("sent_at").isNotNull()
    )
    sent_emails = semi_join(sent_emails, template_keys).select(
        F.col("related_invoice_id").alias("invoice_id"),
        "email_id",
        "template_key",
        "sent_at",
    )
    payments = tables["invoices"].select(
        "invoice_id",
        "amount",
        F.when(status_is("paid"), F.col("paid_date")).alias("paid_at"),
    )
    reminders = with_group_row_number(
        lookup_join(sent_emails, payments, "invoice_id"),
        ["invoice_id"],
        ["sent_at", "email_id"],
        "reminder_number",
    )
    in_attribution_window = (
        F.col("paid_at") <= F.col("sent_at") + hours_interval(credit_hours)
    ).alias("in_time")
    last_reminder = F.max(
        F.struct("reminder_number", "template_key", "amount", in_attribution_window)
    ).alias("last")
    attributed_payments = (
        reminders.filter("sent_at <= paid_at")
        .groupBy("invoice_id")
        .agg(last_reminder)
        .select("last.*")
        .filter("in_time")
    )
    combined = union_by_name(
        reminders.select("template_key", "reminder_number", "email_id"),
        attributed_payments,
    )
    return combined.groupBy("template_key", "reminder_number").agg(
        F.count("email_id").alias("reminder_count"),
        F.count("amount").alias("credited_count"),
        null_to_zero(F.sum("amount")).alias("credited_amount"),
    )
