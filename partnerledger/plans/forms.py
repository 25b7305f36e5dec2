"""Reports on the verification forms."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import month_start
from partnerledger.functions.rules import status_is, status_is_not
from partnerledger.operators.figures import get_latest_forms
from partnerledger.operators.joins import lookup_join, semi_join, with_partner_contact
from partnerledger.operators.monthly_report import BOOKING_ORDER
from partnerledger.operators.ordering import with_group_row_number
from partnerledger.operators.requests import (
    deduplicate_requests,
    is_accepted,
    matches_route,
)
from partnerledger.operators.submissions import (
    validate_submissions,
    validate_verdicts,
    filter_forms_and_bookings,
    parse_answers,
    parse_verdicts,
)
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.scratch import materialize
from partnerledger.sources.tables import open_tables


def form_window_bookings(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    token: str | None = None,
    months_back: int = 3,
    months_ahead: int = 12,
) -> DataFrame:
    """Return the bookings shown on each open form, numbered by date and optionally filtered by form ``token``.

    All of a partner's forms show the same bookings, so row numbers are computed once per partner.
    """
    tables = open_tables(spark, data_dir)
    display_columns = ("guest_name", "service_date", "status", "expected_net_revenue")
    forms, bookings = filter_forms_and_bookings(
        tables["verification_forms"], tables["bookings"], token
    )
    open_forms = forms.filter(status_is_not("submitted")).select(
        "partner_id", "unique_token"
    )
    open_forms = semi_join(open_forms, tables["partners"].select("partner_id"))
    in_window = rules.in_form_window(today, months_back, months_ahead)
    bookings = bookings.filter(in_window).select(
        "booking_id", "partner_id", *display_columns
    )
    numbered = with_group_row_number(
        bookings, ["partner_id"], BOOKING_ORDER, "sort_position"
    )
    return lookup_join(numbered, open_forms, "partner_id").select(
        "unique_token", "booking_id", "partner_id", "sort_position", *display_columns
    )


def overdue_forms(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return forms still unanswered after the grace period, flagging whether each is the partner's latest.

    Each partner has about one form per month, so the join key needs no skew handling.
    """
    tables = open_tables(spark, data_dir)
    forms = tables["verification_forms"]
    latest_months = forms.groupBy("partner_id").agg(
        F.max("report_month").alias("latest_month")
    )
    overdue = forms.filter(rules.form_is_overdue(today, policy))
    return overdue.join(
        with_partner_contact(latest_months, tables["partners"]), "partner_id"
    ).select(
        "unique_token",
        "partner_id",
        "report_month",
        "partner_name",
        "partner_email",
        "sent_date",
        F.datediff(F.lit(today), F.to_date("sent_date")).alias("days_waiting"),
        (F.col("report_month") == F.col("latest_month")).alias("is_latest"),
    )


def latest_verification_forms(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each partner's most recent form and current verification status."""
    tables = open_tables(spark, data_dir)
    latest_forms = get_latest_forms(tables["verification_forms"], today, policy)
    return (
        tables["partners"]
        .select("partner_id", "partner_name")
        .join(latest_forms, "partner_id")
    )


def verification_compliance(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each partner's on-time, late and unanswered form counts and longest streak of unanswered months.

    Forms are pre-aggregated by partner and month, so each window partition has at most one row per month.
    """
    tables = open_tables(spark, data_dir)
    forms = tables["verification_forms"].withColumn(
        "month", month_start("report_month")
    )
    is_submitted = status_is("submitted")
    is_unanswered = status_is_not("submitted")
    on_time_count = F.count_if(
        is_submitted & (F.to_date("submitted_date") <= rules.form_deadline(policy))
    )
    monthly_stats = forms.groupBy("partner_id", "month").agg(
        F.count("*").alias("form_count"),
        on_time_count.alias("on_time_count"),
        (F.count_if(is_submitted) - on_time_count).alias("late_count"),
        F.count_if(is_unanswered).alias("unanswered_count"),
        F.max(F.when(is_submitted, F.col("submitted_date"))).alias("last_submitted"),
    )
    month_window = Window.partitionBy("partner_id").orderBy("month")
    missed_month_index = F.when(
        F.col("unanswered_count") > 0, F.year("month") * 12 + F.month("month")
    )
    is_streak_start = (
        ~F.lag(missed_month_index).over(month_window).eqNullSafe(missed_month_index - 1)
    )
    streaks = monthly_stats.withColumn(
        "start", F.when(is_streak_start, missed_month_index)
    ).withColumn("run", missed_month_index - F.max("start").over(month_window) + 1)
    partner_stats = streaks.groupBy("partner_id").agg(
        *(
            F.sum(name).alias(name)
            for name in (
                "form_count",
                "on_time_count",
                "late_count",
                "unanswered_count",
            )
        ),
        F.coalesce(F.max("run"), F.lit(0))
        .cast("bigint")
        .alias("longest_unanswered_run"),
        F.max("last_submitted").alias("last_submitted"),
    )
    return partner_stats.join(tables["partners"], "partner_id", "left_semi")


def submission_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse form submissions into one typed row per request and booking."""
    submissions = (
        open_tables(spark, data_dir)["api_requests"]
        .filter(matches_route("form_submit"))
        .select("request_id", "body")
    )
    answers = parse_answers(submissions).filter(F.col("booking_id").isNotNull())
    return answers.select(
        "request_id",
        "booking_id",
        "status",
        "final_revenue",
        "rescheduled_date",
        "notes",
        "actionable",
    )


def submission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each form submission would be accepted and how many of its verdicts would be applied."""
    tables = open_tables(spark, data_dir)
    requests = tables["api_requests"].select(
        "request_id", "received_at", "route", "token", "body"
    )
    submissions = deduplicate_requests(requests, "form_submit")
    validated = materialize(
        validate_submissions(submissions, tables["verification_forms"])
    )
    reason_by_column = {
        "applied_count": None,
        "foreign_count": "foreign_booking",
        "unknown_count": "unknown_booking",
    }
    verdict_counts = (
        validate_verdicts(
            parse_verdicts(validated.filter(is_accepted())), tables["bookings"]
        )
        .groupBy("request_id")
        .agg(
            *(
                F.count_if(F.col("reason").eqNullSafe(reason)).alias(name)
                for name, reason in reason_by_column.items()
            )
        )
    )
    return validated.join(verdict_counts, "request_id", "left").select(
        "request_id",
        "partner_id",
        "report_month",
        F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in reason_by_column),
    )
