"""Jobs that import monthly traffic metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.dates import moment, month_start, previous_month
from partnerledger.functions.text import first_matching_label
from partnerledger.jobs.bookkeeping import build_quarantine_rows, with_new_ids
from partnerledger.operators.joins import flagged, anti_join, semi_join
from partnerledger.operators.rows import split, union_by_name
from partnerledger.operators.traffic import (
    COUNT_COLUMNS,
    PARTNER_MONTH_KEY,
    UPLOAD_ORDER,
    validate_records,
    cut_files,
    chunk_uploads,
    upsert_counts,
    read_records,
    repartition_chunks,
    upload_history,
    get_latest_valid_records,
    with_partner_ids,
)
from partnerledger.policy import INTAKE_TIME
from partnerledger.sources import files
from partnerledger.sources.csv_files import read_csv_lines
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize


def traffic_csv_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = INTAKE_TIME,
    csv_dir: str | None = None,
    report_month: date | None = None,
) -> DataFrame:
    """Upsert the uploaded files, or the files in ``csv_dir`` for ``report_month``, into the traffic table.

    Keeps the latest record per partner and month. Invalid files and records are quarantined without
    blocking the rest. Returns the merged table with each row's ``effect``, and its id if it already existed.
    """
    if (csv_dir is None) != (report_month is None):
        raise ValueError("csv_dir and report_month go together")
    with Ledger(spark, data_dir, out_dir).commit("traffic_csv_import") as commit:
        commit.prepare_ids("monthly_traffic_reports")
        if csv_dir:
            chunks = cut_files(
                *read_csv_lines(spark, csv_dir), report_month.replace(day=1)
            )
        else:
            chunks = repartition_chunks(chunk_uploads(commit["traffic_uploads"]))
        merged = _upsert(commit, record_uploads(commit, chunks), run_at)
    return merged.select(
        *PARTNER_MONTH_KEY,
        *COUNT_COLUMNS,
        "effect",
        "upload_id",
        F.col("report_id").alias("stored_report_id"),
    )


def traffic_file_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_file: str,
    report_month: date,
    run_at: datetime = INTAKE_TIME,
) -> DataFrame:
    """Upsert one CSV file of any size into the traffic table and return the outcome of each record.

    Records are numbered from 1 after the header. A partner's last record is ``imported`` and earlier ones are
    ``superseded``; all are superseded if a newer upload has set that month. Records with an unknown email or a
    count that overflows 32 bits are ``rejected`` and quarantined. A missing column, malformed quoting or an
    inconsistent field count rejects the whole file: this is logged in ``upload_history`` and no records are returned.
    """
    with Ledger(spark, data_dir, out_dir).commit("traffic_file_import") as commit:
        if files.is_folder(spark, csv_file):
            raise ValueError("a folder of files is imported by traffic_csv_import")
        commit.prepare_ids("monthly_traffic_reports")
        validated = record_uploads(
            commit,
            cut_files(*read_csv_lines(spark, csv_file), report_month.replace(day=1)),
        )
        imported_numbers = (
            _upsert(commit, validated, run_at)
            .select("record_number")
            .dropna()
            .distinct()
        )
    records = flagged(
        validated.dropna(subset="record_number"), imported_numbers, "won", unique=True
    )
    outcome = first_matching_label(
        rejected=F.col("reason").isNotNull(), imported=F.col("won")
    ).otherwise("superseded")
    return records.select(
        "record_number",
        "partner_email",
        "partner_id",
        *COUNT_COLUMNS,
        outcome.alias("outcome"),
    )


def traffic_upload_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the uploads and record each file's outcome and failed records, without modifying the traffic table."""
    ledger = Ledger(spark, data_dir, out_dir)
    with ledger.commit("traffic_upload_history") as commit:
        record_uploads(
            commit, repartition_chunks(chunk_uploads(commit["traffic_uploads"]))
        )
    return ledger["upload_history"].drop("uploaded_by", "uploaded_at")


def traffic_insert_missing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = INTAKE_TIME,
) -> DataFrame:
    """Backfill each partner's missing months with zero counts, from its creation through the previous month.

    Months before the table's earliest month are not filled, and existing rows are never modified.
    Returns the backfilled table, with each row's id if it already existed.
    """
    last_month = F.lit(previous_month(run_at.date()))
    with Ledger(spark, data_dir, out_dir).commit("traffic_insert_missing") as commit:
        existing = commit["monthly_traffic_reports"]
        first_month = F.greatest(
            month_start("created_at"),
            existing.agg(month_start(F.min("report_month"))).scalar(),
        )
        partners = (
            commit["partners"]
            .withColumn("first_month", first_month)
            .filter(F.col("first_month") <= last_month)
        )
        months = F.explode(
            F.sequence("first_month", last_month, F.expr("INTERVAL 1 MONTH"))
        ).alias("report_month")
        missing = anti_join(
            partners.select("partner_id", months),
            existing.select(*PARTNER_MONTH_KEY).distinct(),
        )
        defaults = {name: F.lit(0) for name in COUNT_COLUMNS} | {
            "created_at": moment(run_at),
            "inserted": F.lit(True),
        }
        inserted = with_new_ids(
            commit, missing, PARTNER_MONTH_KEY, "monthly_traffic_reports"
        ).withColumns(defaults)
        commit.append("monthly_traffic_reports", inserted)
    unchanged = existing.withColumns(
        {"inserted": F.lit(False), "stored_report_id": F.col("report_id")}
    )
    return union_by_name(unchanged, inserted).select(
        *PARTNER_MONTH_KEY, *COUNT_COLUMNS, "inserted", "stored_report_id"
    )


def record_uploads(commit: Commit, chunks: DataFrame) -> DataFrame:
    """Validate chunked uploads, write their history and quarantine rows, and return the validated records.

    Revalidating an upload replaces its earlier entries, since previously unknown partners may now exist.
    """
    validated = validate_records(
        materialize(with_partner_ids(read_records(chunks), commit["partners"]))
    )
    item_key = F.coalesce(F.col("record_number").cast("string"), F.lit(""))
    rejected = build_quarantine_rows(
        validated,
        "traffic_uploads",
        "upload_id",
        item_key,
        F.coalesce("partner_email", "filename"),
    )
    valid_keys = validated.filter(F.col("reason").isNull()).select(
        F.col("upload_id").alias("source_id"), item_key.alias("item")
    )
    commit.merge(
        "quarantine",
        rejected,
        remove=semi_join(
            commit["quarantine"].filter("source = 'traffic_uploads'"), valid_keys
        ),
    )
    history = upload_history(validated)
    commit.merge("upload_history", history)
    commit.summarize(
        history,
        files=F.count("*"),
        files_refused=F.count_if(F.col("outcome") != "imported"),
        records_imported=F.sum("records_success"),
        records_failed=F.sum("records_failed"),
    )
    return validated


def finalize_merge(commit: Commit, merged: DataFrame, run_at: datetime) -> DataFrame:
    """Record the source upload of each upserted row and return ``merged`` with ids assigned to inserted rows."""
    commit.merge(
        "traffic_origins",
        merged.filter("effect != 'kept'")
        .select(*PARTNER_MONTH_KEY, *UPLOAD_ORDER)
        .distinct(),
    )
    inserted, existing = split(merged, F.col("effect") == "inserted")
    inserted = with_new_ids(
        commit, inserted, PARTNER_MONTH_KEY, "monthly_traffic_reports"
    )
    return union_by_name(existing, inserted.withColumn("created_at", moment(run_at)))


def _upsert(commit: Commit, validated: DataFrame, run_at: datetime) -> DataFrame:
    """Upsert the latest valid records into the traffic table and return it with each row's ``effect``."""
    latest_records = get_latest_valid_records(validated, commit["traffic_origins"])
    merged = materialize(
        upsert_counts(commit["monthly_traffic_reports"], latest_records)
    )
    commit.replace("monthly_traffic_reports", finalize_merge(commit, merged, run_at))
    return merged
