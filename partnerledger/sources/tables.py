"""Read tables from an extract or a ledger.

An extract is a directory with one ``<table>.parquet`` per table; a feed may have a ``<table>.jsonl``
in addition or instead. A ledger is the directory that jobs write to: immutable Parquet directories,
plus one small manifest per commit that lists the directories making up each table. Tables
that no job has written are read from the extract.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerledger.sources import files, filing
from partnerledger.sources.filing import (
    OPEN_PERIOD,
    PERIOD,
    SECTION,
    period,
    period_of,
    read_buckets,
    section,
)
from partnerledger.sources.json_lines import read_lines, parse_valid_rows
from partnerledger.sources.schemas import FEED_TABLES, LEDGER_TABLES, TABLES

# If a manifest omits a table's section count, it defaults to the bucket count, capped at this value.
MAX_IMPLIED_SECTIONS = 64


@dataclass
class TableLayout:
    """A table's storage layout: data directories, and change directories that override their rows by key.

    The first directory may belong to the extract. Its rows in the ``vacated`` periods have moved to later directories.
    """

    columns: str
    parts: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    buckets: int = 0
    vacated: list[str] = field(default_factory=list)
    sections: int = field(default_factory=lambda: filing.SECTIONS_PER_BUCKET)

    @property
    def folders(self) -> list[str]:
        return self.parts + self.changes

    @property
    def loose(self) -> list[str]:
        """The data directories that are not partitioned by period."""
        return [part for part in self.parts if not period_of(part)]

    def filed(self, periods: Collection[str] | None = None) -> list[str]:
        """Return the partition directories for ``periods``, or for all periods by default."""
        return [
            part
            for part in self.parts
            if period_of(part) and (periods is None or period_of(part) in periods)
        ]


@dataclass
class Manifest:
    """The state of a ledger after a commit. Version 0 is the unmodified extract."""

    extract: str
    feeds: str
    version: int = 0
    job: str | None = None
    tables: dict[str, TableLayout] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)
    outbox: dict[str, str] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def manifest_path(ledger_dir: str, version: int) -> str:
    return f"{ledger_dir}/_commits/{version:010d}.json"


def read_manifest(spark: SparkSession, ledger_dir: str, version: int) -> Manifest:
    """Read the manifest for commit ``version`` of the ledger in ``ledger_dir``."""
    raw_manifest = json.loads(
        files.read_text(spark, manifest_path(ledger_dir, version))
    )
    for layout in raw_manifest["tables"].values():
        if layout.get("buckets"):
            layout.setdefault("sections", min(layout["buckets"], MAX_IMPLIED_SECTIONS))
    return Manifest(
        **raw_manifest
        | {
            "tables": {
                name: TableLayout(**layout)
                for name, layout in raw_manifest["tables"].items()
            }
        }
    )


def latest_version(spark: SparkSession, ledger_dir: str) -> int:
    """Find the latest commit version by binary search, since streams create too many manifests to list."""
    low, high = 0, 1
    while files.exists(spark, manifest_path(ledger_dir, high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (mid, high)
            if files.exists(spark, manifest_path(ledger_dir, mid))
            else (low, mid)
        )
    return low


class Tables:
    """A consistent snapshot of all tables: ``tables["bookings"]`` returns a DataFrame."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.manifest = manifest

    def __getitem__(self, name: str) -> DataFrame:
        df = self.read(name, self.layout(name).parts)
        path = self.json_path(name)
        return (
            df.union(parse_valid_rows(read_lines(self.spark.read, path), name))
            if path
            else df
        )

    def read(self, name: str, parts: list[str]) -> DataFrame:
        """Read the given data directories and merge in all of the table's changes."""
        df = self.scan(name, parts)
        if not self.layout(name).changes:
            return df
        return self._unchanged(name, df).union(
            self.changes(name).filter(~F.col("_deleted")).select(*df.columns)
        )

    def scan(self, name: str, directories: list[str]) -> DataFrame:
        """Read the given directories as written, without applying later updates or deletes."""
        layout = self.layout(name)

        def read_parquet(*paths: str) -> DataFrame:
            reader = self.spark.read.schema(layout.columns)
            df = reader.parquet(*paths, recursiveFileLookup=any(map(period_of, paths)))
            return df if paths else df.limit(0)

        if layout.vacated and directories[:1] == layout.parts[:1]:
            return (
                read_parquet(directories[0])
                .filter(~period(name).isin(layout.vacated))
                .union(read_parquet(*directories[1:]))
            )
        return read_parquet(*directories)

    def unfiled(self, name: str, periods: Collection[str]) -> DataFrame:
        """Return the rows for ``periods`` still in the extract, plus all unpartitioned appends and changes."""
        layout = self.layout(name)
        extract_path = self.input_path(name)
        df = self.read(name, [part for part in layout.loose if part != extract_path])
        if extract_path not in layout.parts or not (
            remaining_periods := set(periods).difference(layout.vacated)
        ):
            return df
        return self._unchanged(
            name,
            self.scan(name, [extract_path]).filter(
                period(name).isin(remaining_periods)
            ),
        ).union(df)

    def in_periods(self, name: str, periods: Collection[str]) -> DataFrame:
        """Return the rows for ``periods`` with a ``section`` column. Filtering or joining on it prunes partitions."""
        layout = self.layout(name)
        unpartitioned_df = (
            self.unfiled(name, periods)
            .withColumn(PERIOD, period(name))
            .filter(F.col(PERIOD).isin(list(periods)))
        )
        unpartitioned_df = unpartitioned_df.withColumn(
            SECTION, section(name, layout.sections)
        ).drop(PERIOD)
        reader = self.spark.read.schema(f"{layout.columns}, {SECTION} string")
        partition_dfs = [reader.parquet(path) for path in layout.filed(periods)]
        return (
            self._unchanged(name, reduce(DataFrame.union, partition_dfs)).union(
                unpartitioned_df
            )
            if partition_dfs
            else unpartitioned_df
        )

    def open_bookings(self, partners: DataFrame | None = None) -> DataFrame:
        """Return bookings that can still be verified or billed, optionally limited to the ``partner_id``s in ``partners``.

        Files of settled bookings are skipped, and dynamic partition pruning skips other partners' sections.
        Spark only prunes when the other side of the join has a filter, hence the always-true filter on the section.
        """
        bookings = self.in_periods("bookings", [OPEN_PERIOD])
        if partners is None:
            return bookings.drop(SECTION)
        partner_keys = partners.select(
            "partner_id", F.lit(OPEN_PERIOD).alias(PERIOD)
        ).distinct()
        partner_keys = partner_keys.withColumn(
            SECTION, section("bookings", self.layout("bookings").sections)
        )
        partner_bookings = bookings.join(
            partner_keys.filter(F.col(SECTION) > ""),
            [SECTION, "partner_id"],
            "left_semi",
        )
        return partner_bookings.select(*bookings.columns).drop(SECTION)

    def in_buckets(self, name: str, partition_dir: str) -> DataFrame:
        """Read a period's unchanged rows as a bucketed scan, so a join on the table's key does not shuffle them.

        Join each directory separately: Spark 4.1 plans a union of these scans as bucketed, but does not execute it that way.
        """
        layout = self.layout(name)
        return self._unchanged(
            name,
            read_buckets(
                self.spark, name, layout.columns, layout.buckets, partition_dir
            ),
        )

    def layout(self, name: str) -> TableLayout:
        if name in self.manifest.tables:
            return self.manifest.tables[name]
        path = self.input_path(name)
        is_missing = (
            name in LEDGER_TABLES or self.json_path(name)
        ) and not files.exists(self.spark, path)
        return TableLayout(TABLES[name].columns, [] if is_missing else [path])

    def input_path(self, name: str) -> str:
        return f"{self.manifest.feeds if name in FEED_TABLES else self.manifest.extract}/{name}.parquet"

    def in_extract(self, name: str) -> bool:
        """Return whether any of a table's rows are still read from the extract."""
        return self.input_path(name) in self.layout(name).parts

    def json_path(self, name: str) -> str | None:
        """Return the path of a feed's JSON Lines file or directory, or None if it has none."""
        path = f"{self.manifest.feeds}/{name}.jsonl"
        return path if name in FEED_TABLES and files.exists(self.spark, path) else None

    def has_feed(self, name: str) -> bool:
        return bool(self.json_path(name)) or files.exists(
            self.spark, self.input_path(name)
        )

    def changes(self, name: str) -> DataFrame:
        """Return the latest change record for each key. Keys are unique within a change directory."""
        layout = self.layout(name)
        schema = f"{layout.columns}, _deleted boolean, _sequence int"
        changes = self.spark.read.schema(schema).parquet(*layout.changes)
        if len(layout.changes) == 1:
            return changes
        newest_first = Window.partitionBy(*TABLES[name].key).orderBy(
            F.desc("_sequence")
        )
        return (
            changes.withColumn("_age", F.row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _unchanged(self, name: str, df: DataFrame) -> DataFrame:
        if not (change_dirs := self.layout(name).changes):
            return df
        return df.join(
            self.scan(name, change_dirs), list(TABLES[name].key), "left_anti"
        ).select(*df.columns)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return a snapshot of an extract, or of a ledger as of its latest commit."""
    version = latest_version(spark, data_dir)
    if version:
        return Tables(spark, read_manifest(spark, data_dir, version))
    extract_dir = files.qualify_path(spark, data_dir)
    return Tables(spark, Manifest(extract=extract_dir, feeds=extract_dir))
