"""Run a stream so that each micro-batch is committed to the ledger exactly once."""

import hashlib
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from partnerledger.jobs.bookkeeping import retry_on_conflict
from partnerledger.operators.rows import split, union_by_name
from partnerledger.sources import files
from partnerledger.sources.json_lines import (
    validate_lines,
    read_lines,
    parse_valid_rows,
    count_validated_lines,
)
from partnerledger.sources.ledger import Commit, CommitConflict, Ledger
from partnerledger.sources.schemas import TABLES
from partnerledger.sources.scratch import materialize, scratch_scope

# By default Spark silently skips a new file whose timestamp is a week behind the newest one.
MAX_FILE_AGE = "36500d"
MAX_BATCH_ATTEMPTS = 10

BatchHandler = Callable[[Commit, DataFrame], object]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    By default the stream processes the available files and stops. If ``every`` is set to an interval
    such as ``"1 minute"``, it keeps running. Batch size is limited by ``files_per_batch`` if set,
    otherwise by ``bytes_per_batch``.

    With ``file_first``, lookup tables are rewritten in their ledger layout before the first batch. The
    cost is amortized over many batches, so this is the default only for long-running streams.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 * 2**30
    file_first: bool | None = None


AVAILABLE_NOW = Pace()


class TableChanges(NamedTuple):
    """A table snapshot at an earlier commit, and the keys of the rows inserted, updated or deleted since."""

    before: DataFrame
    keys: DataFrame


def create_stream_reader(
    spark: SparkSession, path: str, trigger_config: Pace
) -> DataStreamReader:
    """Create a rate-limited file reader. Fail on a missing path, which could otherwise look like an idle stream."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if trigger_config.files_per_batch:
        return reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.option("maxBytesPerTrigger", trigger_config.bytes_per_batch)


def read_feed_stream(ledger: Ledger, table: str, trigger_config: Pace) -> DataFrame:
    """Stream a table's input from its Parquet files, its valid JSON lines, or both."""
    path = ledger.tables.input_path(table)
    json_path = ledger.tables.json_path(table)
    sources = (
        [
            parse_valid_rows(
                read_line_stream(ledger.spark, json_path, trigger_config), table
            )
        ]
        if json_path
        else []
    )
    if not json_path or files.exists(ledger.spark, path):
        reader = create_stream_reader(ledger.spark, path, trigger_config)
        sources.append(
            reader.schema(TABLES[table].columns).parquet(files.to_glob_pattern(path))
        )
    return union_by_name(*sources)


def read_line_stream(spark: SparkSession, path: str, trigger_config: Pace) -> DataFrame:
    """Stream the lines of the files that arrive in a folder."""
    return read_lines(create_stream_reader(spark, path, trigger_config), path)


def file_searched_tables(ledger: Ledger, trigger_config: Pace, *tables: str) -> None:
    """If configured, rewrite lookup tables from the extract in their ledger layout to enable data skipping.

    This happens once per ledger. If concurrent commits exhaust the retries, the stream still
    starts and falls back to full scans of those tables, with the same results.
    """

    def rewrite_tables() -> None:
        with ledger.commit("file_searched_tables") as commit:
            for table in filter(commit.before.in_extract, tables):
                commit.replace(table, commit[table])

    should_rewrite = (
        bool(trigger_config.every)
        if trigger_config.file_first is None
        else trigger_config.file_first
    )
    if should_rewrite and any(map(ledger.tables.in_extract, tables)):
        try:
            retry_on_conflict(rewrite_tables)
        except CommitConflict as conflict:
            warnings.warn(
                f"{conflict}; batches will scan {', '.join(tables)} until compact_tables has run"
            )


def reset_inherited_counts(ledger: Ledger, stream_name: str, *tables: str) -> None:
    """Truncate a stream's aggregate tables if they were inherited from another ledger.

    In a new ledger the stream replays its feed from the beginning, which would double-count the input.
    """
    manifest = ledger.tables.manifest
    if stream_name not in manifest.marks and manifest.tables.keys() & tables:
        with ledger.commit(f"{stream_name}_restart") as commit:
            for table in tables:
                commit.replace(table, commit[table].limit(0))


def fingerprint_folders(folders: list[str]) -> int:
    """Hash a list of folders. Folders are immutable, so the hash also identifies their contents."""
    return int.from_bytes(hashlib.sha256(repr(folders).encode()).digest()[:8])


def has_changed(commit: Commit, mark_key: str, folders: list[str]) -> bool:
    """Return whether another job changed a table's ``folders`` since the last call with this ``mark_key``."""
    last_fingerprint, commit.manifest.marks[mark_key] = commit.manifest.marks.get(
        mark_key
    ), fingerprint_folders(folders)
    return last_fingerprint != fingerprint_folders(folders)


def get_changes_since(commit: Commit, mark_key: str, table: str) -> TableChanges | None:
    """Return the changes other jobs made to a table since the last call with this ``mark_key``.

    Reads only the newly added folders. Returns ``None`` on the first call, or if a job has rewritten part of the table.
    """
    last_version, commit.manifest.marks[mark_key] = (
        commit.manifest.marks.get(mark_key),
        commit.manifest.version,
    )
    if last_version is None:
        return None
    snapshot = commit.ledger.tables_at(last_version)
    old_layout = snapshot.layout(table)
    new_layout = commit.before.layout(table)
    if old_layout.vacated != new_layout.vacated or not set(old_layout.folders) <= set(
        new_layout.folders
    ):
        return None
    added_folders = [
        folder for folder in new_layout.folders if folder not in old_layout.folders
    ]
    return TableChanges(
        snapshot[table],
        commit.before.scan(table, added_folders).select(*TABLES[table].key),
    )


def run_stream(
    ledger: Ledger,
    stream_name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    trigger_config: Pace,
    feed: str | None = None,
    as_read: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    """Call ``handler`` with a commit and the rows of each micro-batch until the stream ends.

    If the source ``feed`` has JSON lines, invalid lines are routed to ``feed_dead_letters``.
    ``as_read`` can enrich a batch while its rows are still in file order.

    The batch ID is committed atomically with the batch's changes. If the job stops between that commit
    and Spark's checkpoint commit, the replayed batch is detected and skipped. If another job commits
    during a batch, the batch is retried with backoff against the updated tables. After
    ``MAX_BATCH_ATTEMPTS`` attempts the stream fails, and a restart resumes from that batch.
    """
    checkpoint = f"{ledger.folder}/_streams/{stream_name}"
    if stream_name in ledger.tables.manifest.marks and not files.exists(
        ledger.spark, checkpoint
    ):
        raise RuntimeError(
            f"the ledger holds batches of {stream_name}, but the checkpoint that says which is gone: {checkpoint}"
        )

    if json_path := feed and ledger.tables.json_path(feed):
        invalid_df = validate_lines(
            read_line_stream(ledger.spark, json_path, trigger_config), feed
        ).filter("fault IS NOT NULL")
        stream_df, handler = union_by_name(
            stream_df, invalid_df.select(F.struct("*").alias("dead_letter"))
        ), partial(_route_dead_letters, then=handler)

    def is_new_batch(batch_id: int) -> bool:
        return batch_id > ledger.tables.manifest.marks.get(stream_name, -1)

    def attempt_commit(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(ledger.spark), ledger.commit(stream_name) as commit:
            if is_new_batch(batch_id):
                commit.manifest.marks[stream_name] = batch_id
                handler(commit, batch_df)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id):
            with scratch_scope(ledger.spark):
                retry_on_conflict(
                    partial(
                        attempt_commit,
                        materialize(as_read(batch_df), ledger.spark),
                        batch_id,
                    ),
                    MAX_BATCH_ATTEMPTS,
                )

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _route_dead_letters(commit: Commit, arrived: DataFrame, then: BatchHandler) -> None:
    invalid_df, valid_df = split(arrived, F.col("dead_letter").isNotNull())
    commit.merge(
        "feed_dead_letters", count_validated_lines(invalid_df.select("dead_letter.*"))
    )
    then(commit, valid_df.drop("dead_letter"))
