"""Jobs that generate the monthly partner reports and their verification forms."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.dates import resolve_report_month
from partnerledger.functions.rules import status_is
from partnerledger.jobs.bookkeeping import with_new_ids
from partnerledger.operators.monthly_report import (
    LISTED_BOOKING_COLUMNS,
    build_booking_pages,
    build_id_pages_for_missing_forms,
    build_new_forms,
    build_report_documents,
    build_report_headers,
    build_report_emails,
    build_report_pages,
    build_id_pages_from_reports,
)
from partnerledger.operators.ordering import concat_message_parts
from partnerledger.policy import MAILING_TIME, DEFAULT_POLICY, Policy
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize

# Minimal email address validation. Leading and trailing spaces are allowed; the sender trims them.
EMAIL_PATTERN = r"\A *[^@\s]+@[^@\s]+ *\z"


def monthly_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = MAILING_TIME,
    report_month: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Generate each partner's report of traffic and open bookings, by default for the previous month.

    A partner with bookings to verify gets a form unless one exists for the month. The report data is
    exported and the emails are queued once per partner and month. A partner with an invalid address
    is listed in ``report_errors`` and is emailed by the first run after the address is corrected.
    """
    today = run_at.date()
    report_month = resolve_report_month(report_month, today)
    has_valid_email = F.col("partner_email").rlike(EMAIL_PATTERN)
    with Ledger(spark, data_dir, out_dir).commit("monthly_report_run") as commit:
        headers, pages = _prepare_reports(commit, run_at, report_month, policy)
        commit.export("report_data", build_report_documents(pages).write.json)
        errors = headers.filter(~has_valid_email).select(
            "partner_id", "partner_name", F.lit("unusable mail address").alias("error")
        )
        commit.export("report_errors", errors.write.json)
        commit.summarize(
            headers,
            report_month=F.lit(report_month),
            partners=F.count("*"),
            reported=F.count_if(has_valid_email),
            failed=F.count_if(~has_valid_email),
            forms_created=F.count_if(F.col("form_action") == "created"),
            forms_reused=F.count_if(F.col("form_action") == "reused"),
        )
        commit.post(
            mail=build_report_emails(pages.filter(has_valid_email), today, policy)
        )
    return headers.select(
        "partner_id",
        "report_month",
        F.col("partner_email").alias("recipient_email"),
        "traffic_delivered",
        "warm_leads_sent",
        "upcoming_count",
        "upcoming_revenue",
        "to_verify_count",
        "to_verify_revenue",
        "form_action",
        "reused_token",
        "subject",
        "deadline",
    )


def monthly_report_html(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = MAILING_TIME,
    report_month: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Render each partner's report as a complete HTML email, without queueing it.

    Missing forms are created so that every link works; a later report run reuses them.
    """
    with Ledger(spark, data_dir, out_dir).commit("monthly_report_html") as commit:
        _, pages = _prepare_reports(
            commit, run_at, resolve_report_month(report_month, run_at.date()), policy
        )
    emails = concat_message_parts(
        build_report_emails(pages, run_at.date(), policy).drop(
            "message_key", "message_month"
        )
    )
    return emails.withColumnRenamed("body", "html")


def new_verification_forms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = MAILING_TIME,
    report_month: date | None = None,
) -> DataFrame:
    """Create and return the month's missing forms, each with all its bookings and a secret token."""
    report_month = resolve_report_month(report_month, run_at.date())
    with Ledger(spark, data_dir, out_dir).commit("new_verification_forms") as commit:
        sources = (
            commit[name] for name in ("partners", "bookings", "verification_forms")
        )
        forms = _add_forms(
            commit,
            build_id_pages_for_missing_forms(*sources, run_at.date(), report_month),
            report_month,
            run_at,
        )
    return forms.drop("form_id")


def _add_forms(
    commit: Commit, id_pages: DataFrame, report_month: date, run_at: datetime
) -> DataFrame:
    forms = with_new_ids(
        commit,
        build_new_forms(id_pages, report_month, run_at),
        ["partner_id"],
        "verification_forms",
    )
    sent_at = F.col("sent_date")
    commit.append(
        "verification_forms",
        forms.withColumns({"created_at": sent_at, "updated_at": sent_at}),
    )
    return forms


def _prepare_reports(
    commit: Commit, run_at: datetime, report_month: date, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Create missing forms and return one header per partner and all report pages. Bookings are scanned once."""
    today = run_at.date()
    partners = commit["partners"]
    commit.prepare_ids("verification_forms")
    scheduled = (
        commit["bookings"]
        .filter(status_is("scheduled"))
        .select("partner_id", "status", *LISTED_BOOKING_COLUMNS)
    )
    scheduled = materialize(scheduled.join(partners, "partner_id", "left_semi"))
    traffic = commit["monthly_traffic_reports"]
    forms = commit["verification_forms"]
    headers = materialize(
        build_report_headers(
            partners, traffic, scheduled, forms, today, report_month, policy
        )
    )
    booking_pages = materialize(build_booking_pages(scheduled, headers, policy))
    new_forms = _add_forms(
        commit,
        build_id_pages_from_reports(headers, booking_pages, today),
        report_month,
        run_at,
    )
    return headers, build_report_pages(headers, new_forms, booking_pages, today, policy)
