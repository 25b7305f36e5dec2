"""Atomic commits across multiple Parquet tables.

A job stages all writes in its own directory, then publishes a single manifest with an atomic rename.
Readers see the old snapshot before the rename and the new one after it; a failed job leaves only
unreferenced files. Files are never overwritten or deleted. If two jobs start from the same version,
the second to finish fails with ``CommitConflict``; a streaming job then retries its batch.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.sources import files, filing
from partnerledger.sources.filing import PERIOD, SECTION
from partnerledger.sources.schemas import FOREIGN_KEYS, SOFT_FOREIGN_KEYS, TABLES
from partnerledger.sources.scratch import new_shared_path
from partnerledger.sources.tables import (
    TableLayout,
    Tables,
    latest_version,
    manifest_path,
    open_tables,
    read_manifest,
)

# A table's append or change directories are compacted into one when they reach this count.
MAX_FOLDERS = 16
PARALLEL_WRITES = 8

# A table is rebucketed only when it needs more than this multiple of its current bucket count.
MAX_BUCKET_GROWTH = 3


class CommitConflict(FileExistsError):
    """Raised when another job committed first. Nothing was published, so the commit is safe to retry."""


class Ledger:
    """Versioned tables stored in ``out_dir`` and initialized from ``data_dir``.

    Feeds are always read from ``data_dir``, so each run can supply new ones.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = files.qualify_path(
            spark, out_dir or new_shared_path(spark, "ledger")
        )
        initial_manifest = open_tables(spark, data_dir).manifest
        self.tables = Tables(
            spark, replace(initial_manifest, version=0, outbox={}, marks={})
        )
        self._catch_up()

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def tables_at(self, version: int) -> Tables:
        """Return a snapshot of the tables as of ``version``."""
        return Tables(self.spark, read_manifest(self.spark, self.folder, version))

    @contextmanager
    def commit(self, job: str) -> Iterator["Commit"]:
        """Stage a job's writes and publish them atomically if the block exits without an error."""
        self._catch_up()
        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            commit = Commit(self, job, pool)
            yield commit
            for future in commit.writes:
                future.result()
        staged_path = f"{commit.folder}/manifest.json"
        files.write_text(
            self.spark, staged_path, json.dumps(asdict(commit.manifest), indent=1)
        )
        try:
            files.move_into_place(
                self.spark,
                staged_path,
                manifest_path(self.folder, commit.manifest.version),
            )
        except FileExistsError as error:
            raise CommitConflict(
                f"{job} lost version {commit.manifest.version} to another job"
            ) from error
        self.tables = Tables(self.spark, commit.manifest)
        self._release_outbox()

    def _catch_up(self) -> None:
        """Refresh the snapshot to the latest commit, which may come from another job."""
        current_manifest = self.tables.manifest
        if files.exists(
            self.spark, manifest_path(self.folder, current_manifest.version + 1)
        ):
            latest_manifest = read_manifest(
                self.spark, self.folder, latest_version(self.spark, self.folder)
            )
            self.tables = Tables(
                self.spark, replace(latest_manifest, feeds=current_manifest.feeds)
            )
            self._release_outbox()

    def _release_outbox(self) -> None:
        """Publish the last commit's staged messages to the outbox, even if its job failed right after committing."""
        manifest = self.tables.manifest
        for channel, staged_path in manifest.outbox.items():
            if files.exists(self.spark, staged_path):
                with suppress(FileExistsError):
                    files.move_into_place(
                        self.spark,
                        staged_path,
                        f"{self.folder}/outbox/{channel}/{manifest.version:010d}",
                    )


class Commit:
    """The staged writes of one job. Writes start immediately and run concurrently.

    ``commit[name]`` reads a table as of the start of the commit. Each table may be written only once.
    """

    def __init__(self, ledger: Ledger, job: str, pool: ThreadPoolExecutor):
        self.spark = ledger.spark
        self.ledger = ledger
        self.before = ledger.tables
        version = self.before.manifest.version + 1
        self.manifest = replace(
            copy.deepcopy(self.before.manifest), version=version, job=job, outbox={}
        )
        self.folder = (
            f"{ledger.folder}/data/{version:010d}-{job}-{uuid.uuid4().hex[:8]}"
        )
        self.writes: list[Future] = []
        self._pool = pool
        self._names: set[str] = set()
        self._searches: dict[str, Future] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.before[name]

    def meanwhile(self, step: Callable[[], object]) -> None:
        """Run a step in the background, so that computation it needs before writing does not block the job."""
        self.writes.append(self._start(step))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the whole table, deriving the bucket count from its current on-disk and uncompressed sizes."""
        df = self._conform(table, df)
        paths = self.before.layout(table).folders
        if buckets := filing.estimate_bucket_count(self.spark, table, paths):
            buckets = max(
                buckets,
                filing.estimate_uncompressed_bucket_count(
                    self.before.scan(table, paths)
                ),
            )
        self._file(
            table,
            filing.repartition_by_bucket(df, table, buckets),
            TableLayout(_format_schema(df), buckets=buckets),
        )

    def rewrite(
        self,
        table: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Callable[[], DataFrame]:
        """Apply ``transform`` to only those partitions of a bucketed table listed in ``affected_df.period``.

        If ``transform`` joins on the table's key, bucketed rows are rewritten without a shuffle. Unbucketed
        appended rows are transformed too, and the extract's other periods stay in place. After the commit,
        the returned function reads the whole table, including any columns added by ``transform``, which
        are null for rows that were not rewritten.

        If the table needs rebucketing, all bucketed partitions are transformed and written to more buckets.
        Both initial bucketing and rebucketing use the row count without scanning string columns, since most
        rows may be unaffected.
        """
        layout = self.before.layout(table)
        base_paths = [
            part for part in layout.parts if part == self.before.input_path(table)
        ] + layout.filed()
        periods = self._periods_to_rewrite(table, affected_df, base_paths)
        buckets = filing.estimate_bucket_count(self.spark, table, layout.folders)
        sections = filing.SECTIONS_PER_BUCKET
        if needs_rebucketing := buckets > layout.buckets * MAX_BUCKET_GROWTH:
            periods = sorted({*periods, *map(filing.period_of, layout.filed())})
            buckets = max(
                buckets,
                filing.estimate_uncompressed_bucket_count(
                    self.before.scan(table, layout.folders).select()
                ),
            )
        else:
            buckets = layout.buckets
            sections = layout.sections
        rewrite_paths = layout.filed(periods)
        retained_paths = [part for part in base_paths if part not in rewrite_paths]
        superseded_periods = (
            sorted({*layout.vacated, *periods}) if base_paths != layout.filed() else []
        )
        unbucketed_df = self.before.unfiled(table, periods)
        bucketed_dfs = [self.before.in_buckets(table, part) for part in rewrite_paths]
        if needs_rebucketing:
            unbucketed_df, bucketed_dfs = (
                reduce(DataFrame.union, bucketed_dfs, unbucketed_df),
                [],
            )
        transformed_df = reduce(
            DataFrame.union,
            map(
                transform,
                [
                    filing.repartition_by_bucket(unbucketed_df, table, buckets),
                    *bucketed_dfs,
                ],
            ),
        )
        extra_columns = [
            name for name in transformed_df.columns if name not in unbucketed_df.columns
        ]
        transformed_df = self._conform(table, transformed_df, *extra_columns)
        schema_ddl = _format_schema(transformed_df.drop(*extra_columns))
        path = self._file(
            table,
            transformed_df,
            TableLayout(
                schema_ddl,
                list(retained_paths),
                [],
                buckets,
                superseded_periods,
                sections,
            ),
        )

        def read_updated_table() -> DataFrame:
            written_df = self.spark.read.schema(transformed_df.schema).parquet(
                path, recursiveFileLookup=True
            )
            return written_df.unionByName(
                Tables(self.spark, self.manifest).scan(table, retained_paths),
                allowMissingColumns=True,
            )

        return read_updated_table

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows without rewriting the table. Their keys must never have existed in it.

        Rows appended to a bucketed table remain unbucketed until its next rewrite.
        """
        df = self._conform(table, df)
        layout = self.before.layout(table)
        spec = filing.get_storage_spec(table)
        parts = list(layout.parts)
        if spec.period and not spec.bucket_column:
            self._file(
                table, df, replace(layout, columns=_format_schema(df), parts=parts)
            )
            return
        if (
            len(appended_paths := [part for part in layout.loose if part != parts[0]])
            >= MAX_FOLDERS
        ):
            parts = [part for part in parts if part not in appended_paths]
            df = df.union(self.spark.read.schema(df.schema).parquet(*appended_paths))
            df = df.repartitionByRange(*(TABLES[table].key or df.columns))
        output_path = self._write(table, partial(filing.write_loose, df, table))
        self.manifest.tables[table] = replace(
            layout, columns=_format_schema(df), parts=[*parts, output_path]
        )

    def merge(self, table: str, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Upsert ``df`` by key and delete the other keys listed in ``remove``, writing only the changes."""
        df = self._conform(table, df)
        layout = self.before.layout(table)
        key_columns = list(TABLES[table].key)
        change_paths = layout.changes
        changes_df = df.withColumn("_deleted", F.lit(False))
        if remove is not None:
            changes_df = changes_df.unionByName(
                remove.select(*key_columns, F.lit(True).alias("_deleted")),
                allowMissingColumns=True,
            )
        if len(change_paths) >= MAX_FOLDERS:
            prior_changes_df = (
                self.before.changes(table)
                .drop("_sequence")
                .join(changes_df, key_columns, "left_anti")
            )
            change_paths = []
            changes_df = changes_df.unionByName(prior_changes_df).repartitionByRange(
                *key_columns
            )
        sequenced_df = changes_df.withColumn("_sequence", F.lit(len(change_paths)))
        output_path = self._write(
            table, partial(filing.write_loose, sequenced_df, table)
        )
        self.manifest.tables[table] = replace(
            layout, columns=_format_schema(df), changes=[*change_paths, output_path]
        )

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write an export to a new directory with ``write_fn``, superseding any previous export of that name."""
        self.manifest.exports[name] = self._write(name, write_fn)
        return self.manifest.exports[name]

    def summarize(self, df: DataFrame, **metrics: Column) -> None:
        """Aggregate ``metrics`` over ``df`` and export them as the job's summary, a single JSON document."""
        summary_df = df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        self.export(
            f"{self.manifest.job}_summary",
            summary_df.write.option("ignoreNullFields", False).json,
        )

    def post(self, **channels: DataFrame) -> None:
        """Queue messages as JSON Lines under ``outbox/<channel>``, visible once the commit is published.

        Each row holds a message's ``body``, or one ``part`` of ``part_count``. The ``kind=message`` partition
        gets one line of metadata per message, and ``kind=part`` gets the bodies. Messages are deduplicated
        against ``outbox_log`` with ``unposted`` so that none is sent twice, and new ones are appended to the log.
        """
        log_dfs = []
        for channel, messages_df in channels.items():
            if "part" not in messages_df.columns:
                messages_df = messages_df.withColumns(
                    {"part": F.lit(1), "part_count": F.lit(1)}
                )
            new_messages_df = self.unposted(channel, messages_df)
            lines_df = _build_outbox_lines(new_messages_df.drop("message_month"))
            self.manifest.outbox[channel] = self._write(
                f"outbox-{channel}", lines_df.write.partitionBy("kind").json
            )
            keys_df = new_messages_df.filter("part = 1").select(
                "message_key", "message_month"
            )
            log_dfs.append(keys_df.withColumn("channel", F.lit(channel)))
        self.append("outbox_log", reduce(DataFrame.union, log_dfs))

    def unposted(self, channel: str, messages_df: DataFrame) -> DataFrame:
        """Return the messages whose ``message_key`` has never been queued on this channel.

        Only the log partitions for this channel and each ``message_month`` are scanned.
        """
        if not self.before.layout("outbox_log").parts:
            return messages_df
        log_df = self.before.in_periods(
            "outbox_log",
            _distinct_periods(messages_df.select(filing.period("outbox_log"))),
        )
        return messages_df.join(
            log_df.filter(F.col(SECTION) == channel), "message_key", "left_anti"
        )

    def prepare_ids(self, *tables: str) -> None:
        """Prefetch the maximum ID of each table for which this ledger has not allocated any IDs yet."""
        for table in (
            set(tables) - self.manifest.last_ids.keys() - self._searches.keys()
        ):
            self._searches[table] = self._start(self._highest_id, table)

    def reserve_ids(self, table: str, count: int) -> int:
        """Reserve ``count`` consecutive IDs that have never been used, and return the ID preceding the range."""
        self.prepare_ids(table)
        last_id = (
            self._searches.pop(table).result()
            if table in self._searches
            else self.manifest.last_ids[table]
        )
        self.manifest.last_ids[table] = last_id + count
        return last_id

    def _highest_id(self, table: str) -> int:
        """Return the extract's maximum ID, including dangling foreign keys so that orphans never match a new row."""
        references = [
            (child, column)
            for child, column, parent in FOREIGN_KEYS + SOFT_FOREIGN_KEYS
            if parent == table
        ]
        id_dfs = [
            self.spark.read.schema(f"{column} bigint").parquet(path).toDF("id")
            for name, column in [(table, TABLES[table].id_column), *references]
            if files.exists(self.spark, path := self.before.input_path(name))
        ]
        id_dfs += [
            self.before[name].select(column)
            for name, column in references
            if self.before.json_path(name)
        ]
        return max(reduce(DataFrame.union, id_dfs).agg(F.max("id")).first()[0] or 0, 0)

    def _conform(self, table: str, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Align ``df`` with the table's schema, filling missing columns with null and widening numeric types."""
        empty_df = (
            self.spark.read.schema(self.before.layout(table).columns).parquet().limit(0)
        )
        return empty_df.unionByName(df, allowMissingColumns=True).select(
            *empty_df.columns, *extra_columns
        )

    def _periods_to_rewrite(
        self, table: str, affected_df: DataFrame, base_paths: list[str]
    ) -> list[str]:
        """Return the affected periods plus any with rows superseded by a merge, as a rewrite compacts all merges."""
        layout = self.before.layout(table)
        periods_df = affected_df.select(PERIOD)
        if layout.changes:
            base_df, changes_df = (
                self.before.scan(table, paths) for paths in (base_paths, layout.changes)
            )
            superseded_df = base_df.join(
                changes_df, list(TABLES[table].key), "left_semi"
            )
            periods_df = periods_df.union(superseded_df.select(filing.period(table)))
        return _distinct_periods(periods_df)

    def _file(self, table: str, df: DataFrame, layout: TableLayout) -> str:
        """Register ``layout`` for the table, write ``df`` in that layout and add the output paths to it."""
        self.manifest.tables[table] = layout
        write_fn = partial(
            filing.write_filed, df, table, layout.buckets, layout.sections
        )
        return self._write(table, lambda path: layout.parts.extend(write_fn(path)))

    def _write(self, name: str, write_fn: Callable[[str], None]) -> str:
        if name in self._names:
            raise ValueError(f"{name} is written twice in one commit")
        self._names.add(name)
        path = f"{self.folder}/{name}"
        self.writes.append(self._start(write_fn, path))
        return path

    def _start(self, action: Callable[..., object], *args: str) -> Future:
        return self._pool.submit(
            copy_context().run, inheritable_thread_target(self.spark)(action), *args
        )


def _distinct_periods(df: DataFrame) -> list[str]:
    """Collect the distinct periods. They are years or months, so the result is small regardless of row count."""
    return [period for (period,) in df.select(PERIOD).distinct().collect()]


def _build_outbox_lines(df: DataFrame) -> DataFrame:
    """Build a ``part`` line for every row, plus a ``message`` line for the first part of each message."""
    kinds = F.when(F.col("part") == 1, F.lit(["message", "part"])).otherwise(
        F.lit(["part"])
    )
    fields = {
        name: F.when(
            F.col("kind") == ("part" if name in ("part", "body") else "message"),
            F.col(name),
        )
        for name in df.columns
        if name != "message_key"
    }
    return df.withColumn("kind", F.explode(kinds)).withColumns(fields)


def _format_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
