"""Streaming ingestion of traffic files, either uploaded through the application or dropped into a folder."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.jobs.traffic import record_uploads, finalize_merge
from partnerledger.operators.joins import semi_join, filter_by_range
from partnerledger.operators.rows import union_by_name
from partnerledger.operators.traffic import (
    COUNT_COLUMNS,
    PARTNER_MONTH_KEY,
    cut_files,
    chunk_uploads,
    parse_folder_month,
    upsert_counts,
    repartition_chunks,
    get_latest_valid_records,
)
from partnerledger.policy import INTAKE_TIME
from partnerledger.sources.csv_files import stream_csv_lines, with_positions
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize
from partnerledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    has_changed,
    create_stream_reader,
    read_feed_stream,
    run_stream,
)

TOTAL_COLUMNS = ("partner_count", "uploaded_count", *COUNT_COLUMNS)


def traffic_upload_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = INTAKE_TIME,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert traffic files as they arrive, in any order, and return the monthly totals.

    A late-arriving upload never overwrites a newer one. Totals are fully recomputed on startup
    and after another job writes to the table; otherwise each batch updates them incrementally.
    """
    ledger = _refresh_totals(Ledger(spark, data_dir, out_dir))
    chunks = chunk_uploads(read_feed_stream(ledger, "traffic_uploads", pace))
    run_stream(
        ledger,
        "traffic_upload_stream",
        chunks,
        partial(_process_uploads_batch, run_at=run_at),
        pace,
        "traffic_uploads",
    )
    return ledger["traffic_totals"]


def traffic_folder_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str,
    run_at: datetime = INTAKE_TIME,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert CSV files of any size as they arrive under ``csv_dir/<yyyy-mm>/``, and return the monthly totals.

    Each file is read once, in parallel, and validated like an upload; files outside a month folder are
    rejected with ``no_month``. For each partner and month, the record from the most recently modified file
    is kept, regardless of arrival order. Empty and hidden files are skipped, so copy a file in under a
    dot-prefixed name and then rename it. A corrected file needs a new filename.
    """
    lines_df = stream_csv_lines(
        spark, create_stream_reader(spark, csv_dir, pace), csv_dir
    )
    ledger = _refresh_totals(Ledger(spark, data_dir, out_dir))
    handler = partial(_process_files_batch, run_at=run_at)
    run_stream(
        ledger, "traffic_folder_stream", lines_df, handler, pace, as_read=with_positions
    )
    return ledger["traffic_totals"]


def _refresh_totals(ledger: Ledger) -> Ledger:
    with ledger.commit("traffic_totals_recount") as commit:
        _has_traffic_table_changed(commit)
        commit.replace("traffic_totals", _recompute_totals(commit))
    return ledger


def _process_uploads_batch(commit: Commit, chunks: DataFrame, run_at: datetime) -> None:
    _import_chunks(commit, repartition_chunks(chunks), run_at)


def _process_files_batch(commit: Commit, lines: DataFrame, run_at: datetime) -> None:
    files_df = lines.select("filename", "changed_at").distinct()
    _import_chunks(
        commit,
        cut_files(files_df, lines.drop("changed_at"), parse_folder_month()),
        run_at,
    )


def _import_chunks(commit: Commit, chunks: DataFrame, run_at: datetime) -> None:
    validated_df = record_uploads(commit, chunks)
    months_df = validated_df.select("report_month")
    latest_df = materialize(
        get_latest_valid_records(
            validated_df, filter_by_range(commit["traffic_origins"], months_df)
        )
    )
    existing_df = filter_by_range(commit["monthly_traffic_reports"], months_df)
    replaced_df = materialize(
        semi_join(existing_df, latest_df.select(*PARTNER_MONTH_KEY))
    )
    upserted_df = finalize_merge(
        commit, materialize(upsert_counts(replaced_df, latest_df)), run_at
    )
    commit.merge("monthly_traffic_reports", upserted_df)
    deltas = (
        _to_traffic_deltas(replaced_df, -1),
        _to_traffic_deltas(upserted_df, 1),
        _to_upload_deltas(latest_df.filter("first_upload")),
    )
    base_totals_df = (
        _recompute_totals(commit)
        if _has_traffic_table_changed(commit)
        else commit["traffic_totals"]
    )
    commit.replace("traffic_totals", _sum_by_month(base_totals_df, *deltas))


def _has_traffic_table_changed(commit: Commit) -> bool:
    """Detect writes by other jobs, which add or replace the table's data folders; the stream itself only merges."""
    return has_changed(
        commit,
        "traffic_upload_stream table",
        commit.before.layout("monthly_traffic_reports").parts,
    )


def _recompute_totals(commit: Commit) -> DataFrame:
    traffic_df = commit["monthly_traffic_reports"]
    return _sum_by_month(
        _to_traffic_deltas(traffic_df, 1),
        _to_upload_deltas(
            semi_join(traffic_df, commit["traffic_origins"].select(*PARTNER_MONTH_KEY))
        ),
    )


def _to_traffic_deltas(traffic_df: DataFrame, sign: int) -> DataFrame:
    signed_counts = (
        (F.col(name).cast("bigint") * sign).alias(name) for name in COUNT_COLUMNS
    )
    return traffic_df.select(
        "report_month", F.lit(sign).alias("partner_count"), *signed_counts
    )


def _to_upload_deltas(traffic_df: DataFrame) -> DataFrame:
    return traffic_df.select("report_month", F.lit(1).alias("uploaded_count"))


def _sum_by_month(*dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(*dfs)
        .groupBy("report_month")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in TOTAL_COLUMNS))
    )
