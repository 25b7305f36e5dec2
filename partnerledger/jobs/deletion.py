"""Cascading deletes for partners and bookings."""

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.operators.joins import semi_join
from partnerledger.operators.requests import get_referenced_ids
from partnerledger.operators.rows import union_by_name, update_where
from partnerledger.sources.ledger import Ledger
from partnerledger.sources.schemas import FOREIGN_KEYS, LEDGER_TABLES, TABLES
from partnerledger.sources.scratch import materialize

DELETE_ROUTES = {"partners": "partner_delete", "bookings": "booking_delete"}
RELATIONSHIPS = (*FOREIGN_KEYS, ("partner_notes", "partner_id", "partners"))

# Email log rows are kept when their booking or invoice is deleted; only the foreign key is set to null.
SET_NULL_ON_DELETE = {
    ("email_activity_log", "related_booking_id"),
    ("email_activity_log", "related_invoice_id"),
}


def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply delete requests across all tables in one commit, cascading along foreign keys.

    Deletes cascade only from rows that are actually removed, so existing orphaned references are unchanged.
    Returns one row per deleted or unlinked row, also exported as ``deleted_rows``.
    """
    deleted_keys: dict[str, DataFrame] = {}
    table_reports = []
    with Ledger(spark, data_dir, out_dir).commit("cascade_delete") as commit:
        for table in _tables_in_dependency_order():
            if table in LEDGER_TABLES and not commit.before.layout(table).folders:
                continue
            key, df, route = (
                list(TABLES[table].key),
                commit[table],
                DELETE_ROUTES.get(table),
            )
            requested_ids = (
                get_referenced_ids(commit["api_requests"], route, *key)
                if route
                else None
            )
            affected = materialize(
                _find_affected_rows(table, df, requested_ids, deleted_keys)
            )
            commit.replace(table, _apply_deletes(table, df.join(affected, key, "left")))
            deleted_keys[table] = affected.select(*key)
            row_key = F.concat_ws("/", *key).alias("row_key")
            table_reports.append(
                affected.select(F.lit(table).alias("table_name"), row_key, "effect")
            )
        report = union_by_name(*table_reports)
        path = commit.export("deleted_rows", report.write.parquet)
    return spark.read.schema(report.schema).parquet(path)


def _tables_in_dependency_order() -> list[str]:
    """Return the related tables in topological order, parents before children."""
    sorter = TopologicalSorter()
    for child, _, parent in RELATIONSHIPS:
        sorter.add(child, parent)
    return list(sorter.static_order())


def _find_affected_rows(
    table: str,
    df: DataFrame,
    requested_ids: DataFrame | None,
    deleted_keys: dict[str, DataFrame],
) -> DataFrame:
    """Return the keys of rows that have a delete request or reference a deleted parent.

    Each key comes with the columns that matched (``broken``) and the resulting ``effect``. Each foreign key
    is checked separately on its own column, excluding nulls, so the full table is joined only once.
    """
    key = TABLES[table].key
    deleted_ids = [
        deleted_keys[parent].toDF(column)
        for child, column, parent in RELATIONSHIPS
        if child == table
    ]
    if requested_ids is not None:
        deleted_ids.append(requested_ids)
    causes = union_by_name(
        *(
            semi_join(df, ids).select(*key, F.lit(*ids.columns).alias("cause"))
            for ids in deleted_ids
        )
    )
    effect = F.when(
        F.bool_and(F.col("cause").isin(_set_null_columns(table))), "unlinked"
    ).otherwise("deleted")
    return causes.groupBy(*key).agg(
        F.collect_set("cause").alias("broken"), effect.alias("effect")
    )


def _apply_deletes(table: str, df: DataFrame) -> DataFrame:
    """Drop deleted rows and null out broken foreign keys. Expects ``df`` joined with ``_find_affected_rows`` output."""
    for column in _set_null_columns(table):
        df = update_where(
            df, F.array_contains("broken", column), **{column: F.lit(None)}
        )
    return df.filter("effect IS DISTINCT FROM 'deleted'")


def _set_null_columns(table: str) -> list[str]:
    return sorted(column for child, column in SET_NULL_ON_DELETE if child == table)
