"""Batch and streaming readers for JSON Lines files that account for every input line.

Files are read as text and parsed strictly. Spark's built-in JSON source drops blank lines, ignores trailing
text after a value and expands an array into multiple rows, all without reporting a corrupt record.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructField

from partnerledger.functions.dates import to_utc
from partnerledger.functions.json_fields import with_json_fields
from partnerledger.functions.text import first_matching_label, read_date, read_timestamp
from partnerledger.sources import files
from partnerledger.sources.schemas import TABLES

STRICT_PARSERS = {"date": read_date, "timestamp_ntz": read_timestamp}


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each ``line`` of a file or directory, plain or compressed, with ``file`` and ``written_at`` metadata."""
    return reader.text(files.to_glob_pattern(path), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        to_utc("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("line"),
    )


def parse_feed_lines(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse lines into the feed's columns, plus ``file``, ``line`` and the first validation error as ``fault``.

    The error is ``not_json`` if the line is not exactly one JSON object, ``missing_<column>`` if a required
    column is null, or ``unreadable_<column>`` if a value cannot be cast. It is null for valid lines.
    String columns such as ``body`` also accept nested JSON. Unknown fields are ignored.
    """
    fields = DataType.fromDDL(TABLES[feed].columns).fields
    string_schema = ", ".join(f"{field.name} string" for field in fields)
    parsed_df = with_json_fields(
        lines_df.select("file", "line", F.col("line").alias("body")), string_schema
    )
    error_conditions = {"not_json": F.col("fields").isNull() | ~F.is_valid_utf8("line")}
    for field in fields:
        is_present = F.col("fields")[field.name].isNotNull()
        if not field.nullable:
            error_conditions[f"missing_{field.name}"] = ~is_present
        error_conditions[f"unreadable_{field.name}"] = (
            is_present & F.col(field.name).isNull()
        )
    typed_df = parsed_df.select("file", "line", "fields", *map(_cast_field, fields))
    return typed_df.withColumn("fault", first_matching_label(**error_conditions)).drop(
        "fields"
    )


def parse_valid_rows(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's lines and return only the rows that pass validation."""
    return (
        parse_feed_lines(lines_df, feed)
        .filter("fault IS NULL")
        .drop("file", "line", "fault")
    )


def validate_lines(lines_df: DataFrame, feed: str) -> DataFrame:
    """Validate each line and return ``feed``, ``file``, ``fault`` and ``line``, the same schema for every feed."""
    return parse_feed_lines(lines_df, feed).select(
        F.lit(feed).alias("feed"), "file", "fault", "line"
    )


def count_validated_lines(validated_df: DataFrame) -> DataFrame:
    """Aggregate ``validate_lines`` output per file: one row for all valid lines and one per distinct invalid line.

    The invalid rows populate ``feed_dead_letters`` and are identical regardless of which job reads the file.
    """
    invalid_line = F.when(F.col("fault").isNotNull(), F.col("line")).alias("line")
    counts = (
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line")).alias("byte_count"),
    )
    return (
        validated_df.groupBy("feed", "file", "fault", invalid_line)
        .agg(*counts)
        .withColumn("digest", F.sha2("line", 256))
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col("fields")[field.name]
    parser = STRICT_PARSERS.get(field.dataType.simpleString())
    return (parser(raw_value) if parser else raw_value.try_cast(field.dataType)).alias(
        field.name
    )
