"""Jobs that process verification form submissions and remind partners who have not responded."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.dates import format_long_date, moment, resolve_report_month
from partnerledger.functions.rules import status_is
from partnerledger.jobs.bookkeeping import (
    get_new_requests,
    build_verdict_quarantine_rows,
    record_processed_requests,
)
from partnerledger.operators.joins import with_partner_contact
from partnerledger.operators.mail import build_form_reminder_emails
from partnerledger.operators.requests import is_accepted
from partnerledger.operators.rows import split, union_by_name, update_where
from partnerledger.operators.submissions import (
    apply_verdicts,
    validate_submissions,
    validate_verdicts,
    close_forms,
    parse_verdicts,
)
from partnerledger.policy import MAILING_TIME, DEFAULT_POLICY, Policy
from partnerledger.sources.filing import period
from partnerledger.sources.ledger import Ledger
from partnerledger.sources.scratch import materialize


def verification_submission_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply submitted forms to their partners' bookings and close those forms in a single commit.

    Rejected requests are quarantined, as are verdicts on bookings that are unknown or belong to another
    partner. Verdicts are shuffled to match the booking buckets, so already bucketed bookings need no shuffle.
    Returns every booking in its final state with the number of verdicts applied to it.
    """
    with Ledger(spark, data_dir, out_dir).commit(
        "verification_submission_run"
    ) as commit:
        forms = commit["verification_forms"]
        validated = materialize(
            validate_submissions(
                get_new_requests(commit, commit["api_requests"], "form_submit"), forms
            )
        )
        accepted_submissions = validated.filter(is_accepted())
        verdicts = materialize(
            validate_verdicts(
                parse_verdicts(accepted_submissions),
                commit["bookings"],
                period("bookings"),
            )
        )
        accepted_verdicts = verdicts.filter(is_accepted())
        commit.merge(
            "verification_forms",
            close_forms(forms, accepted_submissions, accepted_verdicts),
        )
        get_bookings = commit.rewrite(
            "bookings",
            accepted_verdicts,
            partial(apply_verdicts, verdicts=accepted_verdicts),
        )
        record_processed_requests(
            commit, validated, build_verdict_quarantine_rows(verdicts)
        )
    return (
        get_bookings()
        .fillna({"verdict_count": 0})
        .select(
            "booking_id",
            "partner_id",
            "service_date",
            "status",
            "final_net_revenue",
            "rescheduled_date",
            "verification_date",
            "notes",
            "verdict_count",
        )
    )


def verification_reminder_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = MAILING_TIME,
    report_month: date | None = None,
    spare_since: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Queue deadline-day reminders for the month's unanswered forms and mark those forms overdue.

    The month defaults to the previous one, which the current forms cover. Forms sent on or after
    ``spare_since`` are skipped. Only forms that get a reminder are written. Returns every form
    in its final state.
    """
    is_unanswered = status_is("sent") & (
        F.col("report_month") == resolve_report_month(report_month, run_at.date())
    )
    if spare_since:
        is_unanswered &= F.col("sent_date").isNull() | (
            F.col("sent_date") < moment(spare_since)
        )
    should_remind = F.col("partner_email").isNotNull()
    with Ledger(spark, data_dir, out_dir).commit("verification_reminder_run") as commit:
        unanswered, other_forms = split(commit["verification_forms"], is_unanswered)
        unanswered = with_partner_contact(unanswered, commit["partners"], "left")
        unanswered = update_where(
            unanswered,
            should_remind,
            status=F.lit("overdue"),
            updated_at=moment(run_at),
        )
        unanswered = materialize(
            unanswered.withColumn(
                "deadline_text",
                F.when(should_remind, format_long_date(F.lit(run_at.date()))),
            )
        )
        commit.merge("verification_forms", unanswered.filter(should_remind))
        commit.post(
            mail=build_form_reminder_emails(unanswered.filter(should_remind), policy)
        )
        commit.summarize(unanswered, reminded=F.count_if(should_remind))
    return union_by_name(other_forms, unanswered).select(
        "unique_token",
        "partner_id",
        "report_month",
        "status",
        "updated_at",
        should_remind.alias("reminded"),
        F.col("partner_email").alias("recipient_email"),
        "deadline_text",
    )
