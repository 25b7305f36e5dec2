"""Ingestion of uploaded CSV files into monthly traffic counts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions.csv_text import (
    field_value,
    parse_leading_integer,
    split_fields,
    split_records,
)
from partnerledger.functions.json_fields import with_column_computed_once
from partnerledger.functions.text import first_matching_label, read_date
from partnerledger.operators.csv_records import parse_records
from partnerledger.operators.joins import anti_join, lookup_join
from partnerledger.operators.rows import (
    first_per_key,
    last_per_key,
    named,
    split,
    union_by_name,
)
from partnerledger.sources.scratch import materialize

# Columns that an upload must contain, in any order. Extra columns are allowed.
COUNT_COLUMNS = ("traffic_delivered", "warm_leads_sent")
REQUIRED_COLUMNS = ("partner_email", *COUNT_COLUMNS)

PARTNER_MONTH_KEY = ["partner_id", "report_month"]
UPLOAD_ORDER = ("uploaded_at", "upload_id")
UPLOAD_COLUMNS = ("upload_id", "filename", "report_month", "uploaded_by", "uploaded_at")
RECORDS_PER_CHUNK = 5000

# A month's folder is named 2025-06 or 2025-06-01, or as a partition: report_month=2025-06-01.
MONTH_FOLDER_PATTERN = r"\A(?:report_month=)?([0-9]{4}-[0-9]{2})(?:-01)?/"


def chunk_uploads(uploads: DataFrame, chunk_size: int = RECORDS_PER_CHUNK) -> DataFrame:
    """Split each file into chunks of records, each with the file's header, so large files can be processed in parallel.

    A file without records produces one empty chunk. Supports streaming DataFrames.
    """
    files = with_column_computed_once(
        uploads, "lines", split_records(F.coalesce("file_data", F.lit("")))
    )
    last_index = F.greatest(F.size("lines") - 1, F.lit(1))

    def build_chunk(start: Column) -> Column:
        """Fetch a chunk's lines by index, because ``slice`` would scan the whole file for every chunk."""
        indices = F.sequence(start, F.least(start + chunk_size - 1, last_index))
        records = F.array_compact(
            F.transform(indices, lambda index: F.get("lines", index))
        )
        return F.struct(start.alias("first_record"), records.alias("records"))

    chunks = F.transform(
        F.sequence(F.lit(1), last_index, F.lit(chunk_size)), build_chunk
    )
    files_with_header = files.withColumn(
        "header", F.coalesce(F.get("lines", 0), F.lit(""))
    )
    return files_with_header.select(*UPLOAD_COLUMNS, "header", F.inline(chunks))


def repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition the chunks from ``chunk_uploads``, which otherwise stay in the task that read their file."""
    return chunks.repartition("upload_id", "first_record")


def cut_files(
    file_listing: DataFrame,
    lines: DataFrame,
    report_month: date | Column,
    chunk_size: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Build chunks in the ``chunk_uploads`` format from ``read_csv_lines``, without loading a whole file into one task.

    The upload id is a hash of the file's name, month and content, so a re-ingested file is recognized. The upload
    time is the file's modification time. A file already found to be malformed gets a lone quote as its header.
    """
    parsed = parse_records(lines, chunk_size)
    month = F.lit(report_month)
    uploads = file_listing.join(parsed.files, "filename", "left").select(
        F.xxhash64("filename", month, "digest").alias("upload_id"),
        "filename",
        month.alias("report_month"),
        F.lit(None).cast("string").alias("uploaded_by"),
        F.col("changed_at").alias("uploaded_at"),
        F.when(F.col("malformed"), '"')
        .otherwise(F.coalesce("header", F.lit("")))
        .alias("header"),
        (~F.col("malformed") & (F.col("record_count") > 0)).alias("has_chunks"),
    )
    with_chunks, without_chunks = split(materialize(uploads), F.col("has_chunks"))
    empty_chunk = {"first_record": F.lit(1), "records": F.array().cast("array<string>")}
    return union_by_name(
        lookup_join(parsed.chunks, with_chunks, "filename"),
        without_chunks.withColumns(empty_chunk),
    ).drop("has_chunks")


def parse_folder_month() -> Column:
    """Parse the month from the first folder in ``filename``, or return null if it is not a month folder."""
    return read_date(
        F.concat(F.regexp_extract("filename", MONTH_FOLDER_PATTERN, 1), F.lit("-01"))
    )


def read_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record of each valid chunk, and one row with a null ``record_number`` per invalid chunk."""
    parsed = with_column_computed_once(
        chunks, "header", F.transform(split_fields(F.col("header")), field_value)
    )
    parsed = with_column_computed_once(
        parsed, "records", F.transform("records", split_fields)
    )
    header = F.col("header")
    records = F.col("records")
    has_malformed_record = F.exists(
        records, lambda record: record.isNull() | (F.size(record) != F.size(header))
    )
    missing_cols = F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)
    rejection_reason = first_matching_label(
        no_month=F.col("report_month").isNull(),
        malformed=header.isNull() | has_malformed_record,
        missing_columns=(F.size(records) == 0) | (F.size(missing_cols) > 0),
    )
    negative_indices = {
        name: (-F.array_position(F.reverse(header), name)).cast("int")
        for name in REQUIRED_COLUMNS
    }
    validated = parsed.withColumns(
        {
            "outcome": rejection_reason.otherwise("imported"),
            "places": F.struct(*named(negative_indices)),
        }
    )
    exploded_records = F.posexplode_outer(
        F.when(F.col("outcome") == "imported", records)
    ).alias("index", "record")

    def get_field(name: str) -> Column:
        return field_value(F.element_at("record", F.col("places")[name]))

    return validated.select(
        *UPLOAD_COLUMNS, "outcome", "places", "first_record", exploded_records
    ).select(
        *UPLOAD_COLUMNS,
        "outcome",
        (F.col("first_record") + F.col("index")).alias("record_number"),
        get_field("partner_email").alias("partner_email"),
        *(parse_leading_integer(get_field(name)).alias(name) for name in COUNT_COLUMNS),
    )


def with_partner_ids(records: DataFrame, partners: DataFrame) -> DataFrame:
    """Add ``partner_id`` by exact email match, or null if no partner matches."""
    partner_lookup = partners.groupBy("partner_email").agg(
        F.min("partner_id").alias("partner_id")
    )
    return lookup_join(records, partner_lookup, "partner_email", "left")


def validate_records(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each invalid row from ``with_partner_ids``.

    If any chunk is invalid, its whole file is rejected and reduced to a single row without record data.
    """
    valid_chunk_rows, invalid_chunk_rows = split(
        records, F.col("outcome") == "imported"
    )
    rejected_uploads = materialize(
        first_per_key(
            invalid_chunk_rows, ["upload_id"], [F.col("outcome") != "malformed"]
        )
    )
    valid_upload_rows = anti_join(
        valid_chunk_rows, rejected_uploads.select("upload_id")
    )
    rejection_reason = first_matching_label(
        unknown_partner=F.col("partner_id").isNull(),
        count_out_of_range=F.col("traffic_delivered").isNull()
        | F.col("warm_leads_sent").isNull(),
    )
    return union_by_name(
        valid_upload_rows.withColumn("reason", rejection_reason),
        rejected_uploads.withColumn("reason", F.col("outcome")),
    )


def upload_history(validated: DataFrame) -> DataFrame:
    """Return one row per upload with its outcome and its total, successful and failed record counts."""
    total_count = F.count("record_number")
    valid_count = F.count_if(F.col("reason").isNull())
    return validated.groupBy(*UPLOAD_COLUMNS, "outcome").agg(
        total_count.alias("records_total"),
        valid_count.alias("records_success"),
        (total_count - valid_count).alias("records_failed"),
    )


def get_latest_valid_records(validated: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return the latest valid record per partner and month, unless a newer upload has already set its counts.

    ``first_upload`` is true if no previous upload had set the counts for that partner and month.
    """
    valid_records = validated.filter(F.col("reason").isNull()).select(
        *PARTNER_MONTH_KEY, *COUNT_COLUMNS, *UPLOAD_ORDER, "record_number"
    )
    latest_records = last_per_key(
        valid_records, PARTNER_MONTH_KEY, [*UPLOAD_ORDER, "record_number"]
    )
    applied_uploads = lineage.select(
        *PARTNER_MONTH_KEY, F.struct(*UPLOAD_ORDER).alias("holder")
    )
    joined = latest_records.join(applied_uploads, PARTNER_MONTH_KEY, "left").withColumn(
        "first_upload", F.col("holder").isNull()
    )
    is_latest = F.col("first_upload") | (F.struct(*UPLOAD_ORDER) >= F.col("holder"))
    return joined.filter(is_latest).drop("holder")


def upsert_counts(existing: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Upsert the counts from ``latest_records`` into ``existing``. ``effect`` marks each row as kept, inserted or updated."""
    incoming = latest_records.withColumn("uploaded", F.struct(*COUNT_COLUMNS)).drop(
        *COUNT_COLUMNS
    )
    merge_action = first_matching_label(
        kept=F.col("upload_id").isNull(), inserted=F.col("report_id").isNull()
    ).otherwise("updated")
    updates = {
        name: F.coalesce(F.col("uploaded")[name], name) for name in COUNT_COLUMNS
    } | {"effect": merge_action}
    return (
        existing.join(incoming, PARTNER_MONTH_KEY, "full")
        .withColumns(updates)
        .drop("uploaded")
    )
