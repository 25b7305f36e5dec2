"""Skew-tolerant many-to-one joins.

Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution (AQE) splits
skewed partitions, but only if both sides read directly from a shuffle and no downstream operator
depends on the join's partitioning. An adjacent aggregate or join on the same key silently disables
this optimization. ``lookup_join`` prevents those cases at the cost of shuffle reuse and predicate
pushdown on the join key, so use a plain join for rows that are unique on the key.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.operators.rows import split, union_by_name

# Limits on the number of keys collected and pushed down to a scan, and on the size of each key. Beyond these,
# probing every Bloom filter would cost as much as reading the rows.
MAX_LISTED_KEYS, MAX_KEY_BYTES = 2000, 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup table with one or a few rows per key."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return detach_key_partitioning(
        df.join(detach_key_partitioning(lookup_df, join_keys), join_keys, how),
        join_keys,
    )


def sparse_lookup_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Run a left ``lookup_join`` on a key that is often null. Null keys bypass the join to avoid skew."""
    non_null_key_df, null_key_df = split(df, F.col(on).isNotNull())
    return union_by_name(
        lookup_join(non_null_key_df, lookup_df, on, "left"), null_key_df
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns. ``keys_df`` must be deduplicated."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, joining on all of its columns. ``keys_df`` must be deduplicated."""
    return lookup_join(df, keys_df, keys_df.columns, "left_anti")


def flagged(
    df: DataFrame, keys_df: DataFrame, flag_column: str, *, unique: bool = False
) -> DataFrame:
    """Add a boolean column marking rows found in ``keys_df``. Set ``unique`` to skip skew handling for unique rows."""
    flags_df = keys_df.withColumn(flag_column, F.lit(True))
    joined = (
        df.join(flags_df, keys_df.columns, "left")
        if unique
        else lookup_join(df, flags_df, keys_df.columns, "left")
    )
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull())


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table to a small batch of keys, matching on all columns of ``keys_df``. Duplicates are allowed.

    An outer or anti join from the batch would shuffle the whole table. Filtering it first requires only a scan.
    """
    return semi_join(table, keys_df.distinct())


def fetch_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter like ``filter_by_keys`` on one integer or string column, using predicate pushdown where possible.

    A small key set is pushed down as an IN filter, so Parquet can skip row groups by Bloom filter, dictionary
    or min/max statistics even when the keys are scattered. Larger key sets fall back to a scan and a join.
    """
    (key_column,) = keys_df.columns
    bounded_key = F.when(
        F.octet_length(F.col(key_column).cast("string")) <= MAX_KEY_BYTES,
        F.col(key_column),
    )
    key_values = [
        key
        for (key,) in keys_df.dropna()
        .select(bounded_key)
        .distinct()
        .take(MAX_LISTED_KEYS + 1)
    ]
    if len(key_values) > MAX_LISTED_KEYS or None in key_values:
        return filter_by_keys(table, keys_df)
    return table.filter(
        f"{key_column} IN ({', '.join(map(_to_sql_literal, key_values))})"
        if key_values
        else "false"
    )


def filter_by_range(table: DataFrame, values_df: DataFrame) -> DataFrame:
    """Filter to the min/max range of the single column in ``values_df``. Files outside the range are skipped."""
    column = F.col(*values_df.columns)
    return table.filter(
        column.between(
            values_df.agg(F.min(column)).scalar(), values_df.agg(F.max(column)).scalar()
        )
    )


def find_logged_keys(log_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the keys in ``keys_df`` that already exist in a growing log table.

    The first key column should increase over time, so that log files below the batch's minimum can be skipped.
    """
    pruning_column = keys_df.columns[0]
    return filter_by_keys(
        log_df.filter(
            F.col(pruning_column) >= keys_df.agg(F.min(pruning_column)).scalar()
        ).select(*keys_df.columns),
        keys_df,
    )


def with_partner_contact(
    df: DataFrame, partners: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the partner's name and email address. By default, rows with no matching partner are dropped.

    ``partners`` is a stored table, so AQE can split skewed partitions in a plain join.
    Call ``detach_key_partitioning`` before grouping by partner.
    """
    return df.join(
        partners.select("partner_id", "partner_name", "partner_email"),
        "partner_id",
        how,
    )


def detach_key_partitioning(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so the planner cannot reuse the partitioning of an upstream shuffle."""
    return df.withColumns({key: F.greatest(key, key) for key in key_columns})


def _to_sql_literal(key: int | str) -> str:
    """Format a key as a SQL literal. Strings are untrusted input, so any with special characters are hex-encoded."""
    if isinstance(key, int):
        return f"{key}L"
    return (
        f"'{key}'"
        if re.fullmatch(r"[A-Za-z0-9_-]*", key)
        else f"string(X'{key.encode().hex()}')"
    )
