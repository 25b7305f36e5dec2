"""Ledger maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from partnerledger.sources.filing import STORAGE_SPECS, period_of
from partnerledger.sources.ledger import Ledger


def compact_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact appends and updates into their tables and return each written table's Parquet folder, or one per period.

    Streaming jobs write changes that must be merged on read. After compaction, reads are plain scans again
    and any tool can open the folders. Bookings, invoices and forms still in the source extract are also
    migrated to their storage layout, which a long-running stream would otherwise do on its first start.
    """
    with Ledger(spark, data_dir, out_dir).commit("compact_tables") as commit:
        for table in commit.before.manifest.tables | STORAGE_SPECS:
            layout = commit.before.layout(table)
            in_extract = table in STORAGE_SPECS and commit.before.in_extract(table)
            is_fragmented = len(layout.parts) > max(
                len(set(map(period_of, layout.filed()))), 1
            )
            if layout.changes or in_extract or is_fragmented:
                commit.replace(table, commit[table])
    folders = [
        (table, folder)
        for table, layout in commit.manifest.tables.items()
        for folder in layout.parts
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")
