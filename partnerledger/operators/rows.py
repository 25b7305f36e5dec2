"""Small relational helpers. Deduplication by key uses aggregation, which reduces hot keys before the shuffle."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorting by ``order_by`` ascending with nulls first."""
    return _select_one_per_key(df, key, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorting by ``order_by`` ascending with nulls first."""
    return _select_one_per_key(df, key, order_by, F.max_by)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each keyword whose value is not ``None``."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows where ``condition`` is true and those where it is false or null.

    This lets a job that rewrites a table join only the rows that can change and copy the rest without a shuffle.
    """
    return df.filter(condition), df.filter(~condition.eqNullSafe(True))


def update_where(df: DataFrame, condition: Column, **updates: Column) -> DataFrame:
    """Update columns on the rows that match ``condition``, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_struct = F.struct(*(column for column in df.columns if column not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(value_struct, F.struct(*order_by)).alias("_picked"))
        .select(*key, "_picked.*")
    )
