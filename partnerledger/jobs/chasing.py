"""Collections jobs: payment reconciliation, internal overdue alerts and partner reminders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import format_long_date, format_long_month, moment
from partnerledger.functions.rules import status_is
from partnerledger.jobs.bookkeeping import with_new_ids
from partnerledger.operators import notifications
from partnerledger.operators.attempts import message_id
from partnerledger.operators.joins import lookup_join, with_partner_contact
from partnerledger.operators.mail import build_form_url, render_templates
from partnerledger.operators.payments import PAID_STATUS, get_latest_provider_statuses
from partnerledger.operators.rows import split, union_by_name, update_where
from partnerledger.policy import (
    ALERT_TIME,
    MAILING_TIME,
    PAYMENT_CHECK_TIME,
    DEFAULT_POLICY,
    Policy,
)
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize

RENDERED_EMAIL_COLUMNS = (
    "template_key",
    "recipient_email",
    "outcome",
    "subject",
    "html",
)


def payment_reconciliation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = PAYMENT_CHECK_TIME,
) -> DataFrame:
    """Mark sent invoices as paid when the provider reports payment, and create a notification for each.

    This catches payments whose webhook was never applied. Returns every invoice that was checked.
    """
    paid_updates = {
        "status": F.lit("paid"),
        "paid_date": moment(run_at),
        "updated_at": moment(run_at),
    }
    is_paid = status_is("paid")
    with Ledger(spark, data_dir, out_dir).commit(
        "payment_reconciliation_run"
    ) as commit:
        sent_df, remaining_df = split(
            commit["invoices"],
            status_is("sent") & F.col("external_invoice_id").isNotNull(),
        )
        joined_df = lookup_join(
            sent_df,
            get_latest_provider_statuses(commit["payment_events"]),
            "external_invoice_id",
            "left",
        )
        reconciled_df = materialize(
            update_where(
                joined_df, F.col("provider_status") == PAID_STATUS, **paid_updates
            )
        )
        commit.replace("invoices", union_by_name(remaining_df, reconciled_df))
        commit.summarize(
            reconciled_df,
            checked=F.count("*"),
            paid=F.count_if(is_paid),
            still_pending=F.count_if(~is_paid),
        )
        notifications_df = notifications.invoice_paid(reconciled_df.filter(is_paid))
        commit.append(
            "notifications",
            with_new_ids(commit, notifications_df, ["invoice_id"], "notifications"),
        )
    return reconciled_df.select(
        "invoice_id",
        "partner_id",
        "external_invoice_id",
        "amount",
        "provider_status",
        "status",
        "paid_date",
    )


def overdue_alert_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = ALERT_TIME,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Create and return alerts for overdue forms and payments, skipping those that already have a recent alert."""
    key_cols = ["notification_type", "related_partner_id", "related_invoice_id"]
    with Ledger(spark, data_dir, out_dir).commit("overdue_alert_run") as commit:
        source_dfs = (
            commit[name]
            for name in ("verification_forms", "invoices", "partners", "notifications")
        )
        alerts_df = with_new_ids(
            commit,
            notifications.build_overdue_alerts(*source_dfs, run_at.date(), policy),
            key_cols,
            "notifications",
        )
        commit.append(
            "notifications", alerts_df.withColumn("created_at", moment(run_at))
        )
        alert_types = ("verification_overdue", "payment_overdue")
        commit.summarize(
            alerts_df,
            **{
                name: F.count_if(F.col("notification_type") == name)
                for name in alert_types
            },
        )
    return alerts_df.select(*key_cols, "title", "message")


def rendered_payment_reminders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = MAILING_TIME,
) -> DataFrame:
    """Render the stored ``payment_overdue`` templates for unpaid invoices, then queue and log the emails.

    Each email is sent at most once a day. Returns every invoice and template pair whose delay has elapsed,
    including templates that produce no email because they are inactive or use an unknown placeholder.
    """
    with Ledger(spark, data_dir, out_dir).commit(
        "rendered_payment_reminders"
    ) as commit:
        candidates_df = with_partner_contact(
            commit["invoices"].filter(rules.is_outstanding()), commit["partners"]
        ).withColumns(
            {
                "days_waiting": F.datediff(F.lit(run_at.date()), "due_date"),
                "related_invoice_id": F.col("invoice_id"),
            }
        )
        emails_df = render_templates(
            candidates_df,
            commit["email_templates"].filter("send_trigger = 'payment_overdue'"),
            "invoice_id",
            partnerName=F.col("partner_name"),
            invoiceId=F.col("invoice_id"),
            amount=F.col("amount"),
            dueDate=F.col("due_date"),
            daysOverdue=F.col("days_waiting"),
        )
        emails_df = _queue_and_log_emails(
            commit, emails_df, "related_invoice_id", run_at
        )
    return emails_df.select(
        F.col("related_invoice_id").alias("invoice_id"), *RENDERED_EMAIL_COLUMNS
    )


def rendered_form_reminders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = MAILING_TIME,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Render the stored ``verification_overdue`` templates for unanswered forms, then queue and log the emails.

    The delay is measured from the form's sent date. Otherwise behaves like ``rendered_payment_reminders``.
    """
    with Ledger(spark, data_dir, out_dir).commit("rendered_form_reminders") as commit:
        unanswered_df = with_partner_contact(
            commit["verification_forms"].filter(status_is("sent", "overdue")),
            commit["partners"],
        )
        candidates_df = unanswered_df.withColumn(
            "days_waiting", F.datediff(F.lit(run_at.date()), F.to_date("sent_date"))
        )
        emails_df = render_templates(
            candidates_df,
            commit["email_templates"].filter("send_trigger = 'verification_overdue'"),
            "form_id",
            partnerName=F.col("partner_name"),
            reportMonth=format_long_month("report_month"),
            verificationUrl=build_form_url(policy),
            deadline=format_long_date(rules.form_deadline(policy)),
        )
        emails_df = _queue_and_log_emails(commit, emails_df, "form_id", run_at)
    return emails_df.select("form_id", "partner_id", *RENDERED_EMAIL_COLUMNS)


def _queue_and_log_emails(
    commit: Commit, emails_df: DataFrame, entity_id_col: str, run_at: datetime
) -> DataFrame:
    """Queue and log rendered emails not already sent today. ``entity_id_col`` identifies the related invoice or form."""
    today = F.lit(run_at.date())
    message_cols = message_id(
        F.concat_ws("/", "template_key", entity_id_col, today), today
    )
    emails_df = materialize(
        emails_df.withColumnRenamed("partner_email", "recipient_email").select(
            *message_cols, entity_id_col, "partner_id", *RENDERED_EMAIL_COLUMNS
        )
    )
    rendered_df = emails_df.filter("outcome = 'rendered'").drop("outcome")
    commit.post(mail=rendered_df.withColumnRenamed("html", "body"))
    log_entries_df = with_new_ids(
        commit,
        commit.unposted("mail", rendered_df.drop("html")),
        [entity_id_col, "template_key"],
        "email_activity_log",
    )
    commit.append(
        "email_activity_log",
        log_entries_df.withColumns(
            {"sent_at": moment(run_at), "status": F.lit("sent")}
        ),
    )
    return emails_df
