"""Read-only lookups for the partner-facing report and verification form."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import add_months, format_long_date
from partnerledger.functions.rules import status_is
from partnerledger.functions.text import first_matching_label
from partnerledger.operators.joins import lookup_join
from partnerledger.operators.monthly_report import BOOKING_ORDER, LISTED_BOOKING_COLUMNS
from partnerledger.operators.ordering import with_group_row_number
from partnerledger.operators.rows import (
    first_per_key,
    union_by_name,
    apply_optional_filters,
)
from partnerledger.operators.submissions import filter_forms_and_bookings
from partnerledger.operators.traffic import COUNT_COLUMNS
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.tables import open_tables


class NotFoundError(LookupError):
    """Raised when no record exists for the requested ID."""


def partner_report_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    report_month: date = add_months(TODAY, -2),
    partner_id: int | None = None,
) -> DataFrame:
    """Return the monthly report for one or all partners, without creating a form or an email.

    ``report_month`` may be any day of the month. Each partner gets one row per scheduled booking,
    numbered within its section, or a single row with null booking columns if it has none. Counts default
    to zero for a month with no traffic row. Raises ``NotFoundError`` for an unknown ``partner_id``.
    """
    tables = open_tables(spark, data_dir)
    month = report_month.replace(day=1)
    partners, traffic, bookings = (
        apply_optional_filters(tables[name], partner_id=partner_id)
        for name in ("partners", "monthly_traffic_reports", "bookings")
    )
    if partner_id is not None and partners.isEmpty():
        raise NotFoundError(f"partner {partner_id} not found")
    monthly_traffic = first_per_key(
        apply_optional_filters(traffic, report_month=month).drop("created_at"),
        ["partner_id"],
        ["report_id"],
    )
    headers = partners.join(monthly_traffic, "partner_id", "left").select(
        "partner_id",
        F.lit(month).alias("report_month"),
        "partner_name",
        "partner_email",
        *(
            F.when(F.col("report_id").isNull(), 0).otherwise(F.col(name)).alias(name)
            for name in COUNT_COLUMNS
        ),
    )
    section = (
        F.when(rules.is_upcoming(today), "scheduled")
        .otherwise("needs_verification")
        .alias("section")
    )
    scheduled = bookings.filter(status_is("scheduled")).select(
        "partner_id", section, *LISTED_BOOKING_COLUMNS
    )
    numbered = with_group_row_number(
        scheduled, ["partner_id", "section"], BOOKING_ORDER, "sort_position"
    )
    headers_without_bookings = headers.join(
        numbered.filter("sort_position = 1"), "partner_id", "left_anti"
    )
    report = lookup_join(numbered, headers, "partner_id").unionByName(
        headers_without_bookings, allowMissingColumns=True
    )
    return report.select(
        "partner_id",
        "booking_id",
        *headers.columns[1:],
        "section",
        "sort_position",
        *LISTED_BOOKING_COLUMNS[1:],
    )


def form_token_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    token: str | None = None,
    with_bookings: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Resolve a form ``token``, or every token found in forms and API requests if none is given.

    The outcome is ``not_found``, ``already_submitted`` or ``open``. Open forms include their partner,
    deadline and booking count. ``with_bookings`` requires a token and returns one row per booking on the
    form, in date order and read from the same commit, or a single row if there are no bookings.
    """
    if with_bookings and token is None:
        raise ValueError(
            "bookings are listed for one token; form_window_bookings lists those of all forms"
        )
    tables = open_tables(spark, data_dir)
    forms, bookings = filter_forms_and_bookings(
        tables["verification_forms"], tables["bookings"], token
    )
    if token is None:
        requested_tokens = tables["api_requests"].select("token").dropna().distinct()
    else:
        requested_tokens = spark.range(1).select(F.lit(token).alias("token"))
    form_bookings = bookings.filter(rules.in_form_window(today)).select(
        "partner_id", *LISTED_BOOKING_COLUMNS, "status"
    )
    booking_counts = form_bookings.groupBy("partner_id").count()
    partners = (
        tables["partners"]
        .select("partner_id", "partner_name")
        .join(booking_counts, "partner_id", "left")
    )
    enriched_forms = lookup_join(
        forms.withColumnRenamed("unique_token", "token"), partners, "partner_id", "left"
    )
    outcome = first_matching_label(
        not_found=F.col("partner_name").isNull(),
        already_submitted=status_is("submitted"),
    )
    detail_columns = {
        "partner_id": F.col("partner_id"),
        "partner_name": F.col("partner_name"),
        "deadline_text": format_long_date(
            F.lit(today.replace(day=policy.deadline_day))
        ),
        "booking_count": F.coalesce("count", F.lit(0)),
    }
    resolved_tokens = requested_tokens.join(enriched_forms, "token", "full").select(
        "token",
        outcome.otherwise("open").alias("outcome"),
        *(
            F.when(outcome.isNull(), value).alias(name)
            for name, value in detail_columns.items()
        ),
    )
    if not with_bookings:
        return resolved_tokens
    numbered = with_group_row_number(
        form_bookings, ["partner_id"], BOOKING_ORDER, "sort_position"
    )
    tokens_without_bookings = resolved_tokens.filter(
        F.coalesce("booking_count", F.lit(0)) == 0
    )
    form_rows = union_by_name(
        lookup_join(numbered, resolved_tokens, "partner_id"), tokens_without_bookings
    )
    return form_rows.select(
        *resolved_tokens.columns, "sort_position", *LISTED_BOOKING_COLUMNS, "status"
    ).orderBy("sort_position")
