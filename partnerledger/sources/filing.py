"""Physical storage layout of the large tables, designed for data skipping in Spark and Parquet.

Only built-in features are used: partitioning, bucketing, sorting and Bloom filters. The layout
never affects a table's contents.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.sources import files

# The two partition columns, and the period value for bookings that may still be verified or billed.
PERIOD, SECTION = "period", "section"
OPEN_PERIOD = "open"

# A single task sorts each bucket, and the rows take several times their Parquet size in memory.
BUCKET_BYTES = 32 * 2**20
MIN_BUCKETS = 2

# Repeated values compress well in Parquet, but tasks hold them uncompressed: ``ROW_BYTES`` per row plus string data.
# Size estimates therefore cap the compression ratio at ``MAX_SHRINKAGE``, however small the files are.
ROW_BYTES, MAX_SHRINKAGE = 120, 2

# Each bucket has one file per section. If both scaled with table size, the file count would grow quadratically.
SECTIONS_PER_BUCKET = 2

# A batch probes each Bloom filter with up to a few thousand keys, so the false positive rate must be very low.
BLOOM_ERROR_RATE = 1e-5
ROW_GROUP_LIMIT_OPTION = "parquet.block.row.count.limit"


@dataclass(frozen=True)
class StorageSpec:
    """Partitioning, bucketing and Parquet settings for one table.

    ``period`` and ``section`` are SQL expressions for the partition columns; jobs replace whole periods.
    ``searched_columns`` get a Bloom filter per row group of ``group_rows`` rows, which bounds how much a
    point lookup reads. The session's ``parquet.block.row.count.limit`` takes precedence if set.
    ``varied_columns`` have high cardinality within a row group, so dictionary encoding is disabled for them.
    """

    period: str | None = None
    section: str | None = None
    bucket_column: str | None = None
    sort_columns: tuple[str, ...] = ()
    searched_columns: tuple[str, ...] = ()
    varied_columns: tuple[str, ...] = ()
    group_rows: int = 8192


STORAGE_SPECS = {
    # Settled bookings (invoiced, canceled or rescheduled) are partitioned by year, open ones by partner hash.
    "bookings": StorageSpec(
        period="if(invoiced OR NOT invoiced AND status IN ('canceled', 'rescheduled'),"
        f" string(coalesce(year(service_date), 0)), '{OPEN_PERIOD}')",
        section=f"if({PERIOD} = '{OPEN_PERIOD}', string(pmod(xxhash64(partner_id), {{sections}})), 'all')",
        bucket_column="booking_id",
        sort_columns=("partner_id", "booking_id"),
        searched_columns=("booking_id", "partner_id"),
        varied_columns=(
            "booking_id",
            "guest_name",
            "reported_date",
            "verification_date",
            "created_at",
            "updated_at",
        ),
        group_rows=32_768,
    ),
    "invoices": StorageSpec(searched_columns=("external_invoice_id",)),
    "verification_forms": StorageSpec(
        sort_columns=("unique_token",), searched_columns=("unique_token",)
    ),
    "outbox_log": StorageSpec(
        period="coalesce(date_format(message_month, 'yyyy-MM'), 'none')",
        section="channel",
    ),
}


def get_storage_spec(table: str) -> StorageSpec:
    return STORAGE_SPECS.get(table, StorageSpec())


def period(table: str) -> Column:
    return F.expr(STORAGE_SPECS[table].period).alias(PERIOD)


def section(table: str, sections: int) -> Column:
    """Return the section partition expression. The ``PERIOD`` column must already be present."""
    return F.expr(STORAGE_SPECS[table].section.format(sections=sections)).alias(SECTION)


def period_of(folder: str) -> str | None:
    """Parse the period from a partition path, or return ``None`` if it is not a period partition."""
    name, _, value = folder.rpartition("/")[2].partition("=")
    return value if name == PERIOD else None


def estimate_bucket_count(spark: SparkSession, table: str, folders: list[str]) -> int:
    """Estimate the minimum bucket count from the on-disk size of ``folders``; 0 if the table is not bucketed."""
    if not get_storage_spec(table).bucket_column:
        return 0
    return _bucket_count_for_size(
        spark, sum(files.size(spark, folder) for folder in folders)
    )


def estimate_uncompressed_bucket_count(rows: DataFrame) -> int:
    """Estimate the bucket count from the uncompressed size of ``rows``. Only string columns are scanned."""
    string_size_aggs = [
        F.coalesce(F.sum(F.octet_length(name)), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_count, *string_bytes = rows.agg(F.count("*"), *string_size_aggs).first()
    return _bucket_count_for_size(
        rows.sparkSession, (row_count * ROW_BYTES + sum(string_bytes)) // MAX_SHRINKAGE
    )


def repartition_by_bucket(rows: DataFrame, table: str, buckets: int) -> DataFrame:
    """Repartition to one task per bucket, so that tasks do not each write a file to every bucket.

    The partitioning must survive a join on the bucket column. Spark replaces a shuffle directly below a
    join with the join's own, so a no-op projection is inserted between them.
    """
    if not buckets:
        return rows
    bucket_column = STORAGE_SPECS[table].bucket_column
    other_column = next(name for name in rows.columns if name != bucket_column)
    return rows.repartition(buckets, bucket_column).withColumn(
        other_column, F.greatest(other_column, other_column)
    )


def write_loose(rows: DataFrame, table: str, path: str) -> None:
    """Write rows to a single unpartitioned directory, using the table's sort order and Bloom filters."""
    sort_columns = get_storage_spec(table).sort_columns
    (rows.sortWithinPartitions(*sort_columns) if sort_columns else rows).write.options(
        **_build_write_options(rows, table)
    ).parquet(path)


def write_filed(
    rows: DataFrame, table: str, buckets: int, sections: int, path: str
) -> list[str]:
    """Write rows in the table's layout and return the period partition paths, or ``[path]`` if unpartitioned."""
    spark = rows.sparkSession
    spec = get_storage_spec(table)
    if not spec.period:
        write_loose(rows, table, path)
        return [path]
    output_df = rows.withColumn(PERIOD, period(table)).withColumn(
        SECTION, section(table, sections)
    )
    writer = (
        output_df.write.format("parquet")
        .options(path=path, **_build_write_options(rows, table))
        .partitionBy(PERIOD, SECTION)
    )
    if buckets:
        with _temporary_catalog_table(spark) as temp_table:
            writer.bucketBy(buckets, spec.bucket_column).sortBy(
                *spec.sort_columns
            ).saveAsTable(temp_table)
    else:
        writer.save()
    return sorted(
        f"{path}/{entry.name}"
        for entry in files.entries(spark, path)
        if period_of(entry.name)
    )


def read_buckets(
    spark: SparkSession, table: str, columns: str, buckets: int, folder: str
) -> DataFrame:
    """Read a period partition as a bucketed table, so that joins on the bucket column do not shuffle it."""
    with _temporary_catalog_table(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({columns}) USING parquet OPTIONS (recursiveFileLookup true)"
            f" CLUSTERED BY ({STORAGE_SPECS[table].bucket_column}) INTO {buckets} BUCKETS LOCATION :folder",
            {"folder": folder},
        )
        return spark.table(temp_table)


def _bucket_count_for_size(spark: SparkSession, size: int) -> int:
    bucket_count = max(size // BUCKET_BYTES + 1, MIN_BUCKETS)
    return min(
        bucket_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark only supports bucketing through the catalog. Dropping an external table does not delete its files.
    """
    name = f"partnerledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _build_write_options(rows: DataFrame, table: str) -> dict[str, object]:
    spec = get_storage_spec(table)
    if not spec.searched_columns:
        return {}
    row_group_limit = (
        rows.sparkSession.conf.get(ROW_GROUP_LIMIT_OPTION, None) or spec.group_rows
    )
    bloom_config = {
        "enabled": True,
        "expected.ndv": row_group_limit,
        "fpp": BLOOM_ERROR_RATE,
    }
    bloom_options = {
        f"parquet.bloom.filter.{key}#{name}": bloom_config[key]
        for name in spec.searched_columns
        for key in bloom_config
    }
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": False for name in spec.varied_columns
    }
    return (
        {ROW_GROUP_LIMIT_OPTION: row_group_limit} | bloom_options | dictionary_options
    )
