"""Detect record boundaries in CSV files read in parallel as plain text lines.

Quoted fields may contain newlines, so a task reading from the middle of a file cannot tell whether a line starts
a record. It does if it follows an even number of quotes. Each block therefore counts its quotes and its records
for both starting quote states, and a running sum over one row per block propagates the counts to later blocks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from partnerledger.functions.csv_text import (
    WHITESPACE,
    field_value,
    split_fields,
    split_records,
)
from partnerledger.functions.text import format_template, first_matching_label
from partnerledger.operators.joins import anti_join, lookup_join
from partnerledger.operators.rows import split, union_by_name
from partnerledger.sources.scratch import materialize

BLOCK_KEY = ["filename", "block"]
LINES_PER_BLOCK = 100_000


class CsvFiles(NamedTuple):
    """Metadata and record chunks of parsed CSV files.

    ``files`` has one row per non-blank file: ``filename``, a content ``digest``, a ``malformed`` flag and,
    for well-formed files, the ``header`` and ``record_count``. ``chunks`` has the raw ``records`` after
    the header, with the 1-based number of each chunk's ``first_record``.
    """

    files: DataFrame
    chunks: DataFrame


def parse_records(lines: DataFrame, chunk_size: int) -> CsvFiles:
    """Parse records from rows of ``line``, ``filename``, ``block`` offset and ``position`` within the block.

    A stray quote can make the rest of a file look like one record. Multiline records are therefore
    validated line by line, and a file with an invalid one is marked malformed before any record is assembled.
    The caller is responsible for validating single-line records.
    """
    numbered_lines = _number_lines(lines)
    files = materialize(_summarize_files(numbered_lines))
    valid_lines = anti_join(
        numbered_lines, files.filter("malformed").select("filename")
    )
    headers = (
        valid_lines.filter("record = 0")
        .groupBy("filename")
        .agg(_concat_lines().alias("header"))
    )
    first_record = F.expr(f"(record - 1) div {chunk_size} * {chunk_size} + 1").alias(
        "first_record"
    )
    chunks = (
        valid_lines.filter("record > 0")
        .groupBy("filename", first_record)
        .agg(split_records(_concat_lines()).alias("records"))
    )
    return CsvFiles(files.join(headers, "filename", "left"), chunks)


def find_csv_errors(
    input_files: DataFrame, lines: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return each ``fault`` in ``input_files``, with the ``line_number`` where its record starts.

    Record errors are ``misplaced_quote``, ``open_quote`` (unterminated) and ``uneven_fields``, whose ``detail``
    compares the field count with the header's. The header has ``record_number`` 0 and gets a ``missing_column``
    error for each of ``required_columns`` that it lacks. A file with no data records gets ``no_records``.

    Record boundaries are ambiguous after a quoting error, so no later errors are reported for that file.
    Only counts are shuffled for each record, however many lines a stray quote has merged into it.
    """
    numbered_lines = _number_lines(lines)
    records = materialize(_summarize_records(numbered_lines))
    file_stats = records.groupBy("filename").agg(
        F.max(F.when(F.col("record") == 0, F.col("fields"))).alias("header_fields"),
        F.min(F.when(F.col("quoting").isNotNull(), F.col("record"))).alias("lost_at"),
        F.max("record").alias("record_count"),
    )
    file_stats = materialize(file_stats)
    count_mismatch = "fields != header_fields AND (lost_at IS NULL OR record < lost_at)"
    record_errors = (
        lookup_join(records, file_stats, "filename")
        .filter(f"record = lost_at OR {count_mismatch}")
        .select(
            "filename",
            "line_number",
            "record",
            F.coalesce("quoting", F.lit("uneven_fields")).alias("fault"),
            F.when(
                F.col("quoting").isNull(),
                format_template("{fields} instead of {header_fields}"),
            ).alias("detail"),
        )
    )
    header_lines = anti_join(
        numbered_lines.filter("record = 0"),
        file_stats.filter("lost_at = 0").select("filename"),
    )
    empty_files = input_files.select("filename").join(
        file_stats.filter("record_count > 0 OR lost_at = 0"), "filename", "left_anti"
    )
    errors = union_by_name(
        record_errors,
        _find_missing_columns(header_lines, required_columns),
        empty_files.withColumn("fault", F.lit("no_records")),
    )
    return errors.withColumnRenamed("record", "record_number")


def split_into_lines(
    files: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Explode whole-file rows (``filename``, ``text``) into lines, in the same format as files read in blocks."""
    lines = files.select(
        "filename", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    return lines.withColumn("block", F.expr(f"position div {lines_per_block}"))


def _summarize_records(numbered_lines: DataFrame) -> DataFrame:
    """Return each record's first ``line_number``, its number of ``fields`` and its ``quoting`` error, if any."""
    with_commas = numbered_lines.withColumn("commas", _count_delimiters())
    multiline, single_line = split(
        with_commas, F.col("starts_inside") | F.col("ends_inside")
    )
    merged = multiline.groupBy("filename", "record").agg(
        F.min("line_number").alias("line_number"),
        F.when(F.count("commas") == F.count("*"), F.sum("commas")).alias("commas"),
        F.bool_and("ends_inside").alias("ends_inside"),
    )
    quote_error = first_matching_label(
        misplaced_quote=F.col("commas").isNull(), open_quote=F.col("ends_inside")
    )
    field_count = (F.col("commas") + 1).alias("fields")
    return union_by_name(merged, single_line).select(
        "filename", "record", "line_number", field_count, quote_error.alias("quoting")
    )


def _find_missing_columns(
    header_lines: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    headers = header_lines.groupBy("filename", "record").agg(
        F.min("line_number").alias("line_number"), _concat_lines().alias("header")
    )
    missing = F.array_except(
        F.lit(list(required_columns)),
        F.transform(split_fields(F.col("header")), field_value),
    )
    return headers.withColumns(
        {"fault": F.lit("missing_column"), "detail": F.explode(missing)}
    ).drop("header")


def _count_delimiters() -> Column:
    """Count a line's field delimiters after balancing its quotes; null if it does not parse as a record."""
    balanced_line = F.concat_ws(
        "",
        F.when(F.col("starts_inside"), '"'),
        "line",
        F.when(F.col("ends_inside"), '"'),
    )
    return F.array_size(split_fields(balanced_line)) - 1


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_number``, ``record`` (0 is the header) and flags for whether a line starts and ends inside quotes.

    Blank lines between records are dropped.
    """
    block_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    file_window = Window.partitionBy("filename").orderBy("block")
    is_nonblank = F.trim("line", F.lit(WHITESPACE)) != ""

    def has_odd_preceding_quotes(window: WindowSpec) -> Column:
        return (F.sum("quotes").over(window) - F.col("quotes")) % 2 == 1

    with_quote_counts = lines.withColumn(
        "quotes", F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    )
    start_conditions = {"starts": ~F.col("odd"), "starts_if_quoted": F.col("odd")}
    line_stats = with_quote_counts.withColumn(
        "odd", has_odd_preceding_quotes(block_window)
    ).withColumns(
        {
            name: F.count_if(is_nonblank & is_unquoted).over(block_window)
            for name, is_unquoted in start_conditions.items()
        }
    )
    line_stats = materialize(line_stats)

    start_count = F.when(F.col("quoted"), F.col("starts_if_quoted")).otherwise(
        F.col("starts")
    )
    count_aggs = (
        F.sum("quotes").alias("quotes"),
        *(F.max(name).alias(name) for name in start_conditions),
    )
    size_aggs = (F.count("*").alias("lines"), F.max("position").alias("last_position"))
    blocks = (
        line_stats.groupBy(*BLOCK_KEY)
        .agg(*count_aggs, *size_aggs)
        .withColumn("quoted", has_odd_preceding_quotes(file_window))
    )
    record_offset = F.sum(start_count).over(file_window) - start_count
    line_offset = F.sum("lines").over(file_window) - F.col("last_position")
    block_offsets = materialize(
        blocks.select(
            *BLOCK_KEY,
            "quoted",
            record_offset.alias("earlier"),
            line_offset.alias("shift"),
        )
    )
    starts_inside = F.col("odd") != F.col("quoted")
    return (
        line_stats.join(block_offsets, BLOCK_KEY)
        .filter(is_nonblank | starts_inside)
        .select(
            *lines.columns,
            (F.col("position") + F.col("shift")).alias("line_number"),
            (F.col("earlier") + start_count - 1).alias("record"),
            starts_inside.alias("starts_inside"),
            (starts_inside != (F.col("quotes") % 2 == 1)).alias("ends_inside"),
        )
    )


def _summarize_files(numbered_lines: DataFrame) -> DataFrame:
    """Return one summary row per file, validating its header and multiline records."""
    needs_validation = (
        F.col("starts_inside") | F.col("ends_inside") | (F.col("record") == 0)
    )
    with_commas = numbered_lines.withColumn(
        "commas", F.when(needs_validation, _count_delimiters())
    )
    records = with_commas.groupBy(
        "filename", F.when(needs_validation, F.col("record"))
    ).agg(
        F.bit_xor(F.xxhash64("record", "line")).alias("digest"),
        F.max("record").alias("last"),
        F.sum("commas").alias("commas"),
        (
            F.bool_or(needs_validation & F.col("commas").isNull())
            | F.bool_and("ends_inside")
        ).alias("broken"),
    )
    return records.groupBy("filename").agg(
        F.bit_xor("digest").alias("digest"),
        F.max("last").alias("record_count"),
        (F.bool_or("broken") | (F.min("commas") != F.max("commas"))).alias("malformed"),
    )


def _concat_lines() -> Column:
    """Return an aggregate expression that concatenates lines in their original order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "position", "line")))["line"],
        "\n",
    )
