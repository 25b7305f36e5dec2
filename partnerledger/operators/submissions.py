"""Validation of verification form submissions and the booking updates they produce.

A submitted form is a flat JSON map whose keys end in booking ids: ``status_17``, ``final_revenue_17``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerledger.functions.json_fields import (
    as_decimal,
    as_type,
    explode_json_array,
    with_json_fields,
)
from partnerledger.functions.money import MONEY
from partnerledger.functions.rules import status_is, status_is_not
from partnerledger.functions.text import (
    blank_to_null,
    first_matching_label,
    read_date,
    parse_decimal,
)
from partnerledger.operators.joins import (
    lookup_join,
    semi_join,
    filter_by_keys,
    detach_key_partitioning,
)
from partnerledger.operators.ordering import with_running_totals
from partnerledger.operators.requests import REQUEST_ORDER
from partnerledger.operators.rows import first_per_key, union_by_name
from partnerledger.sources.schemas import VERDICT_STATUSES
from partnerledger.sources.scratch import materialize

FORM_BODY_SCHEMA = "map<string, string>"
ANY_OBJECT_SCHEMA = "struct<>"
ANSWER_FIELDS = ("status", "final_revenue", "rescheduled_date", "notes")
ANSWER_KEY_PATTERN = rf"\A({'|'.join(ANSWER_FIELDS)})_(0|[1-9][0-9]*)\z"
ID_DIGIT_PATTERN = r"(?:(?<=_)|\G)[0-9]"

# Booking columns that verdicts update.
VERDICT_COLUMNS = (
    "status",
    "final_net_revenue",
    "rescheduled_date",
    "verification_date",
    "notes",
    "updated_at",
)


def filter_forms_and_bookings(
    forms: DataFrame, bookings: DataFrame, token: str | None
) -> tuple[DataFrame, DataFrame]:
    """Filter to the form with ``token`` and its partner's bookings using predicate pushdown. Without a token, return all."""
    if token is None:
        return forms, bookings
    forms = forms.filter(F.col("unique_token") == token)
    partner_ids = [form.partner_id for form in forms.select("partner_id").take(1)]
    return forms, bookings.filter(F.col("partner_id").isin(partner_ids))


def validate_submissions(requests: DataFrame, forms: DataFrame) -> DataFrame:
    """Validate deduplicated submissions, adding their form's partner and month, and a ``reason`` if rejected.

    An open form accepts only the first parseable request with its token.
    """
    submissions = _with_readable_flag(requests.drop("partner_id"))
    first_request_id = F.min_by(
        "request_id", F.when(F.col("readable"), F.struct(*REQUEST_ORDER))
    )
    form_states = forms.select(
        F.col("unique_token").alias("token"),
        "partner_id",
        "report_month",
        status_is_not("submitted").alias("open"),
    )
    matched_forms = (
        submissions.groupBy("token")
        .agg(first_request_id.alias("first_request"))
        .join(form_states, "token")
    )
    rejection_reason = first_matching_label(
        unknown_token=F.col("open").isNull(),
        bad_body=~F.col("readable"),
        already_submitted=~F.col("open")
        | (F.col("request_id") != F.col("first_request")),
    )
    validated = lookup_join(submissions, matched_forms, "token", "left").withColumn(
        "reason", rejection_reason
    )
    return validated.drop("readable", "open", "first_request")


def parse_answers(requests: DataFrame) -> DataFrame:
    """Parse each request's ``body`` into one typed row per booking, keeping the request's other columns.

    ``booking_text`` is the id as submitted; ``booking_id`` is null if it overflows a bigint. For
    duplicate JSON keys, the last value is used. Repeated copies of a request are deduplicated.
    """
    passthrough_cols = [column for column in requests.columns if column != "body"]
    entries = with_json_fields(requests, FORM_BODY_SCHEMA).select(
        *passthrough_cols, F.posexplode_outer("fields")
    )
    entries = entries.filter(F.col("key").rlike(ANSWER_KEY_PATTERN))

    def get_answer(field: str) -> Column:
        return blank_to_null(
            F.max_by("value", F.when(F.col("key").startswith(field), F.col("pos")))
        )

    answers = entries.groupBy(
        *passthrough_cols, F.substring_index("key", "_", -1).alias("booking_text")
    ).agg(
        get_answer("status").alias("status"),
        parse_decimal(get_answer("final_revenue"), MONEY).alias("final_revenue"),
        read_date(get_answer("rescheduled_date")).alias("rescheduled_date"),
        get_answer("notes").alias("notes"),
    )
    return answers.withColumns(
        {
            "booking_id": F.col("booking_text").try_cast("bigint"),
            "actionable": status_is(*VERDICT_STATUSES).eqNullSafe(True),
        }
    )


def parse_verdicts(submissions: DataFrame) -> DataFrame:
    """Parse and materialize the verdicts in accepted submissions."""
    return materialize(
        parse_answers(submissions.select(*REQUEST_ORDER, "partner_id", "body")).filter(
            "actionable"
        )
    )


def validate_verdicts(
    verdicts: DataFrame, bookings: DataFrame, *booking_cols: Column
) -> DataFrame:
    """Add ``booking_cols`` to each verdict, and a ``reason`` if the booking is unknown or belongs to another partner."""
    owners = filter_by_keys(bookings, verdicts.select("booking_id"))
    owners = owners.select(
        "booking_id", F.col("partner_id").alias("owner"), *booking_cols
    )
    rejection_reason = first_matching_label(
        unknown_booking=F.col("owner").isNull(),
        foreign_booking=F.col("owner") != F.col("partner_id"),
    )
    return (
        lookup_join(verdicts, owners, "booking_id", "left")
        .withColumn("reason", rejection_reason)
        .drop("owner", "actionable")
    )


def apply_verdicts(bookings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Apply verdicts to their bookings and add ``verdict_count``.

    Updates are last-write-wins per column, so one aggregate per booking is equivalent to applying
    the verdicts in order. The aggregate's key partitioning is detached; otherwise Spark would shuffle
    the bucketed bookings to match it instead of the other way round.
    """

    def get_latest(condition: Column, *columns: Column | str) -> Column:
        return F.max(F.when(condition, F.struct(*REQUEST_ORDER, *columns)))

    latest_verdicts = verdicts.groupBy("booking_id").agg(
        get_latest(F.lit(True), "status", "notes").alias("verdict"),
        get_latest(status_is("completed"), "final_revenue").alias("completion"),
        get_latest(status_is("rescheduled"), "rescheduled_date").alias("move"),
        F.count("*").alias("verdict_count"),
    )
    column_sources = {
        "status": ("verdict", "status"),
        "notes": ("verdict", "notes"),
        "verification_date": ("verdict", "received_at"),
        "updated_at": ("verdict", "received_at"),
        "final_net_revenue": ("completion", "final_revenue"),
        "rescheduled_date": ("move", "rescheduled_date"),
    }
    updates = {
        column: F.when(F.col(source_col).isNull(), F.col(column)).otherwise(
            F.col(source_col)[field]
        )
        for column, (source_col, field) in column_sources.items()
    }
    updated = bookings.join(
        detach_key_partitioning(latest_verdicts, ["booking_id"]), "booking_id", "left"
    ).withColumns(updates)
    return updated.select(
        *bookings.columns, F.coalesce("verdict_count", F.lit(0)).alias("verdict_count")
    )


def close_forms(
    forms: DataFrame, accepted_submissions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return only the forms with an accepted submission, marked submitted with its timestamp and applied verdicts.

    Each form's collected verdict list is bounded by the size of the single request body it was parsed from.
    """
    verdict_struct = F.struct(
        F.col("booking_id").alias("id"),
        "status",
        F.when(status_is("completed"), F.col("final_revenue").cast("string")).alias(
            "final_revenue"
        ),
        F.when(status_is("rescheduled"), F.col("rescheduled_date")).alias(
            "rescheduled_date"
        ),
    )
    verdict_lists = verdicts.groupBy("request_id").agg(
        F.to_json(F.sort_array(F.collect_list(verdict_struct))).alias("verdicts")
    )
    answers = accepted_submissions.join(verdict_lists, "request_id", "left").select(
        F.col("token").alias("unique_token"), "received_at", "verdicts"
    )
    submitted_at = F.col("received_at")
    updates = {
        "status": F.lit("submitted"),
        "submitted_date": submitted_at,
        "updated_at": submitted_at,
        "form_data": F.coalesce("verdicts", F.lit("[]")),
    }
    return (
        forms.join(answers, "unique_token").withColumns(updates).select(*forms.columns)
    )


def explode_form_verdicts(forms: DataFrame) -> DataFrame:
    """Explode submitted forms into one row per verdict, with the form's columns and the verdict's array ``position``.

    Forms whose data is not a JSON array are skipped, as are elements without an integer id or without
    a valid verdict status. An unparseable revenue or date becomes null.
    """

    def get_field(name: str) -> Column:
        return F.try_variant_get("element", f"$.{name}", "variant")

    status = as_type(get_field("status"), "string")
    elements = explode_json_array(
        forms.filter(status_is("submitted")).drop("status"), "form_data"
    )
    return (
        elements.filter(
            (F.schema_of_variant(get_field("id")) == "BIGINT")
            & status.isin(*VERDICT_STATUSES)
        )
        .withColumns(
            {
                "booking_id": as_type(get_field("id"), "bigint"),
                "declared_status": status,
                "declared_revenue": F.when(
                    status == "completed", as_decimal(get_field("final_revenue"), MONEY)
                ),
                "declared_date": F.when(
                    status == "rescheduled",
                    read_date(as_type(get_field("rescheduled_date"), "string")),
                ),
            }
        )
        .drop("element")
    )


def find_first_billable_submissions(
    candidates: DataFrame, submissions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return each partner's first submission that leaves it with completed candidate bookings, all with revenue.

    To avoid rescanning a partner's bookings after every submission, each verdict becomes a delta to
    the completed and unpriced counts, and the deltas are accumulated as running totals. The per-booking
    window is small: the stored state plus at most one verdict per form of the booking's partner.
    """

    def select_status_flags(
        df: DataFrame, revenue_col: str, *order_cols: str
    ) -> DataFrame:
        is_completed = F.col("status").eqNullSafe("completed")
        flags = {
            "completed": is_completed,
            "unpriced": is_completed & F.col(revenue_col).isNull(),
        }
        return df.select(
            "partner_id",
            "booking_id",
            *order_cols,
            *(flag.cast("int").alias(name) for name, flag in flags.items()),
        )

    candidate_verdicts = semi_join(verdicts, candidates.select("booking_id"))
    booking_window = Window.partitionBy("booking_id").orderBy(*REQUEST_ORDER)
    deltas = union_by_name(
        select_status_flags(candidates, "final_net_revenue"),
        select_status_flags(candidate_verdicts, "final_revenue", *REQUEST_ORDER),
    ).withColumns(
        {
            name: F.col(name) - F.lag(name, default=0).over(booking_window)
            for name in ("completed", "unpriced")
        }
    )
    deltas = union_by_name(deltas, submissions.select("partner_id", *REQUEST_ORDER))
    submission_deltas = deltas.groupBy("partner_id", *REQUEST_ORDER).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("completed", "unpriced")
        )
    )
    running_totals = with_running_totals(
        submission_deltas,
        ["partner_id"],
        REQUEST_ORDER,
        billable=F.col("completed"),
        blocking=F.col("unpriced"),
    )
    billable_submissions = running_totals.filter(
        "request_id IS NOT NULL AND billable > 0 AND blocking = 0"
    )
    return first_per_key(
        billable_submissions.select("partner_id", *REQUEST_ORDER),
        ["partner_id"],
        REQUEST_ORDER,
    )


def _with_readable_flag(requests: DataFrame) -> DataFrame:
    """Add a ``readable`` flag that is true if ``body`` is a single JSON object.

    The parser is slow on previously unseen field names, and every form has new ones, so id digits are replaced
    with zeros for this check. This cannot change the result, as JSON only allows underscores inside strings.
    """
    normalized = requests.withColumns(
        {
            "posted_body": F.col("body"),
            "body": F.regexp_replace("body", ID_DIGIT_PATTERN, "0"),
        }
    )
    output_cols = {
        "body": F.col("posted_body"),
        "readable": F.col("fields").isNotNull(),
    }
    return (
        with_json_fields(normalized, ANY_OBJECT_SCHEMA)
        .withColumns(output_cols)
        .drop("posted_body", "fields")
    )
