"""Row numbering, running totals, run numbering, forward fill and pagination for groups of any size.

A plain window sorts a whole group in one task. These operators range-partition by group and sort
order instead, which splits a large group into evenly sized partitions. Each partition is processed
independently, and one summary row per partition provides the offset for the group's later partitions.

``keys`` names the grouping columns, which must not be null; ``order_by`` must leave no ties.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from partnerledger.operators.joins import anti_join, semi_join
from partnerledger.sources.scratch import materialize

SortOrder = Sequence[Column | str]


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> NumberedRows:
    """Number all rows consecutively from 1 and return them with the total row count.

    Only one count per range partition is collected, so the number of shuffle partitions bounds the collect.
    """
    partitioned = _range_partition(df, [], order_by)
    stats = sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.max("_row")).collect()
    )
    running_counts = list(accumulate(row_count for _, row_count, _ in stats))
    offsets = {
        index: total - last_row
        for (index, _, last_row), total in zip(stats, running_counts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    numbered = partitioned.withColumn(
        output_col, F.expr(f"_row + array({offsets_sql})[_slice]")
    )
    return NumberedRows(
        numbered.drop("_slice", "_row"), running_counts[-1] if running_counts else 0
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, optionally adding the group's row count as ``size_col``.

    The partition summaries are materialized so that Spark knows their size and avoids another shuffle if they are small.
    """
    partitioned = _range_partition(df, keys, order_by)
    stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_count"), F.max("_row").alias("_last")
    )
    summary_cols = [
        (F.sum("_count").over(_across_slices_window(keys)) - F.col("_last")).alias(
            "_shift"
        )
    ]
    if size_col:
        summary_cols.append(
            F.sum("_count").over(Window.partitionBy(*keys)).alias(size_col)
        )
    joined = partitioned.join(
        materialize(stats.select(*keys, "_slice", *summary_cols)), [*keys, "_slice"]
    )
    return joined.withColumn(output_col, F.col("_row") + F.col("_shift")).drop(
        "_slice", "_row", "_shift"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add one running total per keyword, from the group's first row through the current row. Values must not be null."""
    partitioned = _range_partition(df, keys, order_by)
    stats = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = F.struct(
        *(
            (F.sum(name).over(_across_slices_window(keys)) - F.col(name)).alias(name)
            for name in values
        )
    )
    joined = partitioned.join(
        stats.select(*keys, "_slice", offsets.alias("_before")), [*keys, "_slice"]
    )
    totals = {
        name: F.col("_before")[name] + F.sum(value).over(_within_slice_window(keys))
        for name, value in values.items()
    }
    return joined.withColumns(totals).drop("_slice", "_row", "_before")


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    compare_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each group's runs of consecutive rows with equal ``compare_cols``, starting from 1."""
    value = F.struct(*compare_cols)
    is_run_start = ~value.eqNullSafe(
        F.lag(value).over(Window.partitionBy(*keys, "_slice").orderBy("_row"))
    )
    local_runs = _range_partition(df, keys, order_by).withColumn(
        output_col, F.sum(is_run_start.cast("bigint")).over(_within_slice_window(keys))
    )
    stats = local_runs.groupBy(*keys, "_slice").agg(
        F.max(output_col).alias("_runs"),
        F.min_by(value, "_row").alias("_first"),
        F.max_by(value, "_row").alias("_last"),
    )
    continues_run = (
        F.col("_first")
        .eqNullSafe(F.lag("_last").over(_across_slices_window(keys)))
        .cast("bigint")
    )
    offset = F.sum(F.col("_runs") - continues_run).over(
        _across_slices_window(keys)
    ) - F.col("_runs")
    joined = local_runs.join(
        stats.select(*keys, "_slice", offset.alias("_shift")), [*keys, "_slice"]
    )
    return joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_slice", "_row", "_shift"
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
    position_col: str,
    **lead_cols: str,
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each group, and number the group's rows from 1 as ``position_col``.

    Each ``alias=column`` keyword adds the value of ``column`` in the group's next row, which must not be null.
    """
    partitioned = _range_partition(df, keys, order_by)
    last_values = (
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_row"))).alias(column)
        for column in columns
    )
    first_values = (
        F.min_by(column, "_row").alias(alias) for alias, column in lead_cols.items()
    )
    stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias(position_col), *last_values, *first_values
    )
    preceding_window = _across_slices_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_values = F.struct(
        (
            F.sum(position_col).over(_across_slices_window(keys)) - F.col(position_col)
        ).alias(position_col),
        *(
            F.last(column, ignorenulls=True).over(preceding_window).alias(column)
            for column in columns
        ),
        *(
            F.lead(alias).over(_across_slices_window(keys)).alias(alias)
            for alias in lead_cols
        ),
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy("_row")
    boundary = F.col("_around")
    local_values = {
        column: F.last(column, ignorenulls=True).over(_within_slice_window(keys))
        for column in columns
    }
    local_values |= {
        alias: F.lead(column).over(local_window) for alias, column in lead_cols.items()
    }
    values = {
        column: F.coalesce(value, boundary[column])
        for column, value in local_values.items()
    }
    joined = partitioned.join(
        stats.select(*keys, "_slice", boundary_values.alias("_around")),
        [*keys, "_slice"],
    )
    filled = joined.withColumns(
        values
        | {position_col: boundary[position_col] + F.row_number().over(local_window)}
    )
    return filled.drop("_slice", "_row", "_around")


def paginate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item: Column,
    page_size: int = 100_000,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Collect all of each group's rows into pages of at most ``page_size`` items, in ascending order.

    Returns the grouping columns, ``page``, ``page_count``, the group's ``item_count`` and ``items``.
    Groups are counted first, unless ``sizes`` provides each group's ``count`` or an upper bound on it.
    Only groups larger than one page incur the cost of row numbering.
    """

    def build_single_pages(small_groups: DataFrame) -> DataFrame:
        aggregated = small_groups.groupBy(*keys).agg(
            F.count("*").alias("item_count"),
            _collect_sorted(item, *order_by).alias("items"),
        )
        return aggregated.selectExpr("*", "1L AS page", "1L AS page_count")

    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    multi_page_keys = sizes.filter(F.col("count") > page_size).select(*keys)
    if multi_page_keys.isEmpty():
        return build_single_pages(df)
    multi_page_keys = materialize(multi_page_keys)
    large_groups = semi_join(df, multi_page_keys).select(
        *keys, *order_by, item.alias("_item")
    )
    numbered = with_group_row_number(
        large_groups, keys, order_by, "_position", "item_count"
    ).selectExpr(
        "*",
        f"(_position - 1) div {page_size} + 1 AS page",
        f"(item_count - 1) div {page_size} + 1 AS page_count",
    )
    pages = numbered.groupBy(*keys, "page", "page_count", "item_count").agg(
        _collect_sorted(F.col("_item"), "_position").alias("items")
    )
    return build_single_pages(anti_join(df, multi_page_keys)).unionByName(pages)


def concat_pages(pages: DataFrame) -> DataFrame:
    """Concatenate each group's pages, for outputs that require a single list per group.

    Items are already sorted and formatted at this point, and single-page groups are not shuffled again.
    """
    keys = [
        column
        for column in pages.columns
        if column not in ("page", "page_count", "items")
    ]
    concatenated = (
        pages.filter("page_count > 1")
        .groupBy(*keys)
        .agg(F.flatten(_collect_sorted(F.col("items"), "page")))
    )
    return pages.filter("page_count = 1").select(*keys, "items").union(concatenated)


def concat_message_parts(parts: DataFrame) -> DataFrame:
    """Return one row per message with its full ``body``, from rows that each hold one ``part`` of ``part_count``."""
    pages = parts.withColumnsRenamed(
        {"part": "page", "part_count": "page_count", "body": "items"}
    )
    messages = concat_pages(pages.withColumn("items", F.array("items")))
    return messages.withColumn("body", F.array_join("items", "")).drop("items")


def top(
    df: DataFrame, order_by: SortOrder, limit: int, output_col: str = "sort_position"
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. Each task keeps only its own first ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str = "sort_position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to its window group limit threshold, Spark trims every group to ``limit`` rows per task before the
    shuffle, so a skewed group stays small. Larger limits use range-partitioned row numbering.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        numbered = with_group_row_number(df, keys, order_by, output_col)
    return numbered.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id ``_slice`` and a ``_row`` id consecutive within it.

    Range boundaries are sampled, so the result is materialized to give all consumers the same partitioning.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        partitioned.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _collect_sorted(item: Column, *order_by: str) -> Column:
    """Collect ``item`` into an array sorted by ``order_by``. The group must be of bounded size."""
    return F.sort_array(F.collect_list(F.struct(*order_by, item.alias("item"))))["item"]


def _within_slice_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _across_slices_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_slice")
