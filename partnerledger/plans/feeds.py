"""Read-only profiling and validation reports for the raw input feeds."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from partnerledger.functions.dates import moment
from partnerledger.functions.json_fields import with_json_members
from partnerledger.functions.text import first_matching_label
from partnerledger.operators.booking_requests import BOOKING_BODY_SCHEMA
from partnerledger.operators.csv_records import split_into_lines, find_csv_errors
from partnerledger.operators.joins import lookup_join
from partnerledger.operators.json_shapes import (
    ROOT_PATH,
    count_shapes,
    iter_schema_paths,
)
from partnerledger.operators.partner_requests import (
    NOTE_BODY_SCHEMA,
    PARTNER_BODY_SCHEMA,
)
from partnerledger.operators.payments import EVENT_BODY_SCHEMA, parse_events
from partnerledger.operators.rows import union_by_name, apply_optional_filters
from partnerledger.operators.submissions import ANSWER_FIELDS
from partnerledger.operators.template_requests import TEMPLATE_FIELD_SPECS
from partnerledger.operators.traffic import REQUIRED_COLUMNS
from partnerledger.policy import TODAY
from partnerledger.sources.csv_files import read_csv_lines
from partnerledger.sources.scratch import materialize
from partnerledger.sources.tables import open_tables

# Schemas used to parse request bodies, by route. Bodies of unlisted routes are never read.
ROUTE_BODY_SCHEMAS = {
    (
        "booking_report",
        "admin_booking",
        "portal_booking",
        "booking_update",
    ): BOOKING_BODY_SCHEMA,
    ("partner_create", "partner_update"): PARTNER_BODY_SCHEMA,
    ("note_add",): NOTE_BODY_SCHEMA,
    ("form_submit",): ", ".join(f"`{field}_#` string" for field in ANSWER_FIELDS),
    ("template_update",): ", ".join(
        f"{field} {data_type}" for field, data_type, _ in TEMPLATE_FIELD_SPECS.values()
    ),
}
FEED_KIND_KEY = ["feed", "kind"]
FAULT_COLUMNS = ("line_number", "record_number", "fault", "detail")


def feed_field_profile(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, recent_days: int = 7
) -> DataFrame:
    """Profile the fields in request and webhook bodies to detect schema drift.

    Jobs parse bodies with fixed schemas, so a renamed or retyped field would otherwise only surface as missing
    payments. Returns one row per feed, ``kind`` (route, event type or ``unknown``), ``path`` and ``shape``.
    ``is_read`` indicates whether the path is in the schema for that kind. Logged messages are not deduplicated.

    Messages received since ``recent_days`` days before ``today`` are recent. ``trend`` is ``new`` if a path and shape
    appear only in recent messages and the kind also has older ones, ``gone`` in the reverse case, and otherwise ``steady``.
    """
    tables = open_tables(spark, data_dir)
    feed_sources = {"api_requests": (tables["api_requests"], "route")}
    feed_sources["payment_events"] = (
        parse_events(tables["payment_events"]),
        "event_type",
    )
    message_dfs = (
        df.select(
            F.lit(feed).alias("feed"),
            F.coalesce(kind_column, F.lit("unknown")).alias("kind"),
            "received_at",
            "body",
        )
        for feed, (df, kind_column) in feed_sources.items()
    )
    measures = (
        F.count("*").alias("message_count"),
        F.count_if(
            F.col("received_at") >= moment(today - timedelta(recent_days))
        ).alias("recent_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    shape_counts = materialize(
        count_shapes(
            with_json_members(union_by_name(*message_dfs)), FEED_KIND_KEY, *measures
        )
    )
    kind_totals = (
        shape_counts.filter(F.col("path") == ROOT_PATH)
        .groupBy(*FEED_KIND_KEY)
        .agg(
            F.sum("message_count").alias("kind_count"),
            F.sum("recent_count").alias("kind_recent_count"),
        )
    )
    trend = first_matching_label(
        new=F.expr("recent_count = message_count AND kind_recent_count < kind_count"),
        gone=F.expr("recent_count = 0 AND kind_recent_count > 0"),
    )
    return lookup_join(shape_counts, kind_totals, FEED_KIND_KEY).select(
        *FEED_KIND_KEY,
        "path",
        "shape",
        _is_declared_path().alias("is_read"),
        trend.otherwise("steady").alias("trend"),
        "message_count",
        "recent_count",
        "kind_count",
        "first_seen",
        "last_seen",
    )


def traffic_upload_faults(
    spark: SparkSession, data_dir: str, *, upload_id: int | None = None
) -> DataFrame:
    """Return the location and cause of validation errors in uploaded traffic files, optionally for one upload.

    The import rejects a file if and only if it has a row here. See ``operators.csv_records.find_csv_errors`` for error types.
    """
    uploads = apply_optional_filters(
        open_tables(spark, data_dir)["traffic_uploads"], upload_id=upload_id
    )
    file_contents = uploads.select(
        F.col("upload_id").cast("string").alias("filename"),
        F.col("file_data").alias("text"),
    )
    errors = find_csv_errors(
        file_contents, split_into_lines(file_contents), REQUIRED_COLUMNS
    )
    upload_errors = errors.select(
        F.col("filename").cast("bigint").alias("upload_id"), *FAULT_COLUMNS
    )
    return lookup_join(
        upload_errors, uploads.select("upload_id", "filename"), "upload_id"
    ).select("upload_id", "filename", *FAULT_COLUMNS)


def traffic_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``traffic_upload_faults`` checks on a CSV file of any size, or a directory of them, passed as ``data_dir``."""
    return find_csv_errors(*read_csv_lines(spark, data_dir), REQUIRED_COLUMNS).select(
        "filename", *FAULT_COLUMNS
    )


def _is_declared_path() -> Column:
    def is_path_in_schema(schema: str) -> Column:
        return F.col("path").isin(*iter_schema_paths(DataType.fromDDL(schema)))

    is_declared = F.when(
        F.col("feed") == "payment_events", is_path_in_schema(EVENT_BODY_SCHEMA)
    )
    for routes, schema in ROUTE_BODY_SCHEMAS.items():
        is_declared = is_declared.when(
            F.col("kind").isin(*routes), is_path_in_schema(schema)
        )
    return is_declared.otherwise(F.col("path") == ROOT_PATH)
