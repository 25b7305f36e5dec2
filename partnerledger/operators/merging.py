"""Merge accepted edits into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerledger.operators.joins import detach_key_partitioning
from partnerledger.operators.requests import REQUEST_ORDER
from partnerledger.operators.rows import last_per_key


def get_effective_edits(edits: DataFrame, key: str) -> DataFrame:
    """Deduplicate edits by ``key``, keeping a deletion if there is one and the latest update otherwise."""
    return last_per_key(edits, [key], ["deleted", *REQUEST_ORDER])


def apply_edits(
    table: DataFrame, edits: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Drop deleted rows and overwrite ``columns`` of updated rows, even with nulls. Expects at most one edit per key."""
    edit_structs = edits.select(
        key,
        F.struct("deleted", *columns, F.col("received_at").alias("updated_at")).alias(
            "edit"
        ),
    )
    edit = F.col("edit")
    assignments = {
        name: F.when(edit.isNull(), F.col(name)).otherwise(edit[name])
        for name in (*columns, "updated_at")
    }
    joined = table.join(detach_key_partitioning(edit_structs, [key]), key, "left")
    return (
        joined.filter(edit.isNull() | ~edit["deleted"])
        .withColumns(assignments)
        .drop("edit")
    )


def apply_partial_edits(
    table: DataFrame, edits: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Set each of ``columns`` to its latest non-null value in ``edits``, keeping the current value if there is none."""
    sort_key = F.struct(*REQUEST_ORDER)
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in columns
    ]
    edit_structs = edits.groupBy(key).agg(
        F.struct(*latest_values, F.max("received_at").alias("updated_at")).alias("edit")
    )
    assignments = {
        name: F.coalesce(F.col("edit")[name], name) for name in (*columns, "updated_at")
    }
    return table.join(edit_structs, key, "left").withColumns(assignments).drop("edit")
