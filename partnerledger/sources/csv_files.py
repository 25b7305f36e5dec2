"""Lossless CSV export and import, and readers for uploaded CSV files of any size."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from partnerledger.functions.dates import to_utc
from partnerledger.sources import files
from partnerledger.sources.scratch import new_scratch_path

COPY_PREFIX = "copy-"

# Suffixes allowed after ``.csv``. bzip2 files are splittable across tasks; a gzip file is read by a single task.
COMPRESSION_SUFFIXES = ("", ".gz", ".bz2")
VISIBLE_CSV_GLOB = "[!_.]*.[cC][sS][vV]{" + ",".join(COMPRESSION_SUFFIXES) + "}"

# RFC 4180 quoting, no whitespace trimming, microsecond timestamps. Null is an empty field; an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with a header. For sorted input, the part file names follow the sort order."""
    rows.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``.

    Spark parses strings equal to ``nullValue`` as null, so it is set to a random sentinel that won't occur in the data.
    """
    options = CSV_OPTIONS | {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the file listing and raw lines of a single file, or of every ``.csv`` file in a directory.

    The ``.csv`` extension is matched case-insensitively, and files may be compressed.

    The listing has ``filename`` and ``changed_at`` (UTC). Each ``line`` has its ``filename``, the offset of
    its input split (``block``), and a ``position`` that increases within that split. Unlike CSV records,
    line boundaries can be found from any offset, so a large file can be read in parallel.

    Spark skips empty and hidden files, so the listing is built from the file system and hidden
    files are read from renamed copies.
    """
    file_entries = [entry for entry in files.entries(spark, path) if entry.is_file]
    if files.is_folder(spark, path):
        folder, pattern = path, VISIBLE_CSV_GLOB
        file_entries = [entry for entry in file_entries if _is_csv(entry.name)]
    else:
        folder = files.qualify_path(spark, path).rpartition("/")[0]
        pattern = "[!_.]*"
    line_dfs = [_read_text_lines(spark, path, pattern, name_from=1)]
    if hidden_names := [
        entry.name for entry in file_entries if entry.name.startswith(("_", "."))
    ]:
        scratch_dir = new_scratch_path(spark)
        for name in hidden_names:
            files.copy(spark, f"{folder}/{name}", f"{scratch_dir}/{COPY_PREFIX}{name}")
        line_dfs.append(
            _read_text_lines(spark, scratch_dir, "*", name_from=len(COPY_PREFIX) + 1)
        )
    listing_df = spark.createDataFrame(
        file_entries,
        "filename string, is_file boolean, size bigint, changed_at timestamp_ntz",
    )
    return listing_df.select("filename", "changed_at"), reduce(
        DataFrame.union, line_dfs
    )


def stream_csv_lines(
    spark: SparkSession, reader: DataStreamReader, folder: str
) -> DataFrame:
    """Stream the raw lines of non-hidden ``.csv`` files arriving in ``folder`` or its subdirectories.

    Each ``line`` has its ``block``, its file's ``changed_at``, and a ``filename`` relative to ``folder``.
    A micro-batch contains whole files and must be passed to ``with_positions`` before any shuffle.
    """
    text_df = reader.text(
        files.to_glob_pattern(folder),
        lineSep="\n",
        pathGlobFilter=VISIBLE_CSV_GLOB,
        recursiveFileLookup=True,
    )
    prefix_regex = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{files.depth(spark, folder)}}}/"
    relative_path = _decode_uri_path(
        F.regexp_replace("_metadata.file_path", prefix_regex, "")
    )
    return text_df.select(
        *_line_columns(relative_path),
        to_utc("_metadata.file_modification_time").alias("changed_at"),
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that is consecutive within each block. ``lines`` must still be in scan order."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def _is_csv(filename: str) -> bool:
    return any(
        filename.removesuffix(suffix).lower().endswith(".csv")
        for suffix in COMPRESSION_SUFFIXES
    )


def _read_text_lines(
    spark: SparkSession, path: str, pattern: str, name_from: int
) -> DataFrame:
    text_df = spark.read.text(
        files.escape_glob(path), lineSep="\n", pathGlobFilter=pattern
    )
    return with_positions(
        text_df.select(
            *_line_columns(
                F.substr(_decode_uri_path("_metadata.file_name"), F.lit(name_from))
            )
        )
    )


def _line_columns(filename: Column) -> list[Column]:
    block_start = F.col("_metadata.file_block_start")
    return [
        filename.alias("filename"),
        block_start.alias("block"),
        F.make_valid_utf8("value").alias("line"),
    ]


def _decode_uri_path(path: Column | str) -> Column:
    """Percent-decode a URI path, preserving ``+`` instead of decoding it as a space."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
