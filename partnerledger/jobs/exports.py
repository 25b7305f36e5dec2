"""File exports of dashboard metrics and lists. Each export overwrites the previous one with the same name."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.operators.charges import enrich_invoices
from partnerledger.operators.figures import (
    booking_measures,
    invoice_measures,
    build_status_board,
)
from partnerledger.operators.rows import named, union_by_name, apply_optional_filters
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.csv_files import read_csv, write_csv
from partnerledger.sources.ledger import Ledger


def dashboard_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Export the dashboard's summary metrics for partners, bookings and invoices as one JSON document."""
    with Ledger(spark, data_dir, out_dir).commit("dashboard_stats") as commit:
        table_stats = union_by_name(
            commit["partners"].agg(F.count("*").alias("partner_count")),
            commit["bookings"].agg(*named(booking_measures(today))),
            commit["invoices"].agg(*named(invoice_measures())),
        )
        stats = table_stats.agg(
            *(F.max(name).alias(name) for name in table_stats.columns)
        )
        path = commit.export(
            "dashboard_stats", stats.write.option("ignoreNullFields", False).json
        )
    return spark.read.schema(stats.schema).json(path)


def partner_status_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the status board as CSV, one row per partner sorted by name, and return the rows read back."""
    with Ledger(spark, data_dir, out_dir).commit("partner_status_overview") as commit:
        sources = (
            commit[name]
            for name in ("partners", "verification_forms", "bookings", "invoices")
        )
        board = build_status_board(*sources, today, policy).orderBy(
            "partner_name", "partner_id"
        )
        path = commit.export("partner_status", partial(write_csv, board))
    return read_csv(spark, path, board.schema)


def invoice_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    status: str | None = None,
    partner_id: int | None = None,
) -> DataFrame:
    """Export the detailed invoice list as CSV, newest first, optionally filtered by status or partner.

    Returns the rows read back from the files. The round trip is lossless.
    """
    with Ledger(spark, data_dir, out_dir).commit("invoice_csv_export") as commit:
        invoices = apply_optional_filters(
            commit["invoices"], status=status, partner_id=partner_id
        )
        details = enrich_invoices(
            invoices,
            commit["partners"],
            commit["bookings"],
            commit["invoice_line_items"],
            today,
        )
        sorted_details = details.orderBy(
            F.desc_nulls_first("created_at"), F.desc("invoice_id")
        )
        path = commit.export("invoice_list", partial(write_csv, sorted_details))
    return read_csv(spark, path, details.schema)
