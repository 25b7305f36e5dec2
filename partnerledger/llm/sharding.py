"""Split an ordered corpus into shards, minimizing the size of the largest shard.

Rows with the same key form a group that is never split, and each shard is a contiguous key range. The minimum
shard capacity is found by binary search, checking each candidate with greedy packing.

The search uses per-range totals rather than individual groups, and assumes that a range with several groups
can be cut anywhere. This relaxation gives a lower bound. Spark then splits only the ranges that were cut,
until every cut falls on a group boundary, at which point the bound is optimal.
The ranges form a tree with a fan-out of 64, so each pass collects a few hundred totals per shard and a corpus
64 times larger needs one extra pass. All row-level work uses built-in Spark expressions.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.texts import null_to_empty
from partnerledger.operators.ordering import with_group_row_number
from partnerledger.sources.scratch import materialize

SPLIT_BITS = 6

# Ranges with at most this many rows are split directly into individual key groups.
SMALL_RANGE_ROWS = 256


class KeyRange(NamedTuple):
    lowest: int
    highest: int
    size: int
    rows: int

    @property
    def divisible(self) -> bool:
        return self.lowest < self.highest


def stored_size(text: Column | str = "text") -> Column:
    """Return the text's size in UTF-8 bytes, plus one byte for its separator."""
    return F.octet_length(null_to_empty(text)).cast("bigint") + 1


def content_key(text: Column | str = "text") -> Column:
    """Return a content hash that co-locates identical texts and gives a deterministic pseudo-random order."""
    return F.xxhash64(null_to_empty(text))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, ordering slots within a shard by ``key`` and ``doc_id``.

    ``key`` is an integer and defaults to ``content_key``; ``size`` defaults to ``stored_size``. Each
    successive shard is balanced as evenly as the minimum capacity allows, and no shard is empty
    unless there are fewer groups than shards.

    A null key is treated as 0, and a size that is null or below 1 as 1. Duplicate rows get adjacent
    slots, and null ids sort first in their group. Null and empty texts form one group, and a group
    larger than an even share determines the capacity. Empty input gives empty output, and existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = content_key() if key is None else F.coalesce(key.cast("bigint"), F.lit(0))
    size = stored_size() if size is None else F.greatest(size.cast("bigint"), F.lit(1))
    boundaries = _find_shard_boundaries(
        materialize(docs.select(key.alias("key"), size.alias("size"))), num_shards
    )
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", key.alias("key"))
    sharded = keyed.withColumn("shard", _shard_for_key(F.col("key"), boundaries))
    numbered = with_group_row_number(sharded, ["shard"], ["key", "doc_id"], "slot")
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Reading a partition's files in name order gives rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _find_shard_boundaries(sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the start key of every shard except the first."""
    top_level = 64 - SPLIT_BITS - (num_shards - 1).bit_length()
    ranges = _summed(sizes, F.shiftright("key", top_level))
    # Each cut wastes part of a group, so the cuts drift between passes like a random walk.
    margin = 2 * math.isqrt(num_shards) + 16
    while ranges:
        offsets = list(accumulate((key_range.size for key_range in ranges), initial=0))
        capacity = _find_min_capacity(ranges, offsets, num_shards)
        cuts = set(_greedy_cuts(ranges, offsets, num_shards, capacity)).difference(
            offsets
        )
        to_split = _select_ranges_to_split(
            ranges, {bisect_right(offsets, cut) - 1 for cut in cuts}, margin
        )
        to_split |= {
            r for r in ranges if r.divisible and r.size * num_shards * 8 > offsets[-1]
        }
        if not to_split:
            return [
                ranges[index].lowest
                for index in _balanced_cuts(
                    offsets, min(num_shards, len(ranges)), capacity
                )
            ]
        ranges = sorted(
            [*set(ranges) - to_split, *_split_ranges(sizes, to_split, top_level)]
        )
    return []


def _summed(sizes: DataFrame, part: Column) -> list[KeyRange]:
    """Aggregate ``sizes`` by ``part`` and return the sorted key ranges."""
    range_stats = sizes.groupBy(part.alias("part")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(KeyRange(*row) for row in range_stats.drop("part").collect())


def _select_ranges_to_split(
    ranges: Sequence[KeyRange], indexes: set[int], margin: int
) -> set[KeyRange]:
    """Return the divisible ranges at ``indexes`` or within ``margin`` rows of them, where the cuts may move next."""
    offsets = list(accumulate((key_range.rows for key_range in ranges), initial=0))
    selected = set()
    for index in indexes:
        start, stop = bisect_left(offsets, offsets[index] - margin), bisect_right(
            offsets, offsets[index + 1] + margin
        )
        selected.update(
            key_range for key_range in ranges[start : stop - 1] if key_range.divisible
        )
    return selected


def _split_ranges(
    sizes: DataFrame, ranges: set[KeyRange], top_level: int
) -> list[KeyRange]:
    """Split ``ranges`` into child ranges, finding their keys by joining on the bit prefix above each ``level``."""
    nodes = []
    for key_range in ranges:
        suffix_bits = (key_range.lowest ^ key_range.highest).bit_length()
        level = suffix_bits + (top_level - suffix_bits) % SPLIT_BITS
        mask = (
            -1
            if key_range.rows <= SMALL_RANGE_ROWS
            else -1 << max(level - SPLIT_BITS, 0)
        )
        nodes.append(
            {"level": level, "prefix": key_range.lowest >> level, "mask": mask}
        )
    node_rows = F.inline(
        _array_literal(nodes, "array<struct<level: int, prefix: bigint, mask: bigint>>")
    )
    keys = sizes.withColumn(
        "level", F.explode(F.lit(sorted({node["level"] for node in nodes})))
    )
    keys = keys.withColumn("prefix", F.expr("shiftright(key, level)"))
    matched = keys.join(
        sizes.sparkSession.range(1).select(node_rows), ["level", "prefix"]
    )
    return _summed(matched, F.col("key").bitwiseAND(F.col("mask")))


def _array_literal(values: list, data_type: str) -> Column:
    """Encode a long list as a single JSON literal, which Spark parses once."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _find_min_capacity(
    ranges: Sequence[KeyRange], offsets: Sequence[int], num_shards: int
) -> int:
    low, high = 0, offsets[-1]
    while high - low > 1:
        mid = (low + high) // 2
        if _greedy_cuts(ranges, offsets, num_shards, mid)[-1] == offsets[-1]:
            high = mid
        else:
            low = mid
    return high


def _greedy_cuts(
    ranges: Sequence[KeyRange], offsets: Sequence[int], num_shards: int, capacity: int
) -> list[int]:
    """Return the cumulative size at each shard boundary under greedy packing, never cutting a single-group range."""
    cuts = [0]
    for _ in range(num_shards):
        max_end = min(cuts[-1] + capacity, offsets[-1])
        index = bisect_right(offsets, max_end) - 1
        cuts.append(
            max_end
            if index < len(ranges) and ranges[index].divisible
            else offsets[index]
        )
    return cuts


def _balanced_cuts(offsets: Sequence[int], num_shards: int, capacity: int) -> list[int]:
    """Return boundary indexes into ``offsets``, each as near an even share of the remainder as capacity allows.

    Greedy cuts alone would leave all the unused capacity in the last shards.
    """
    last = len(offsets) - 1
    min_cuts = [last]
    for _ in range(num_shards - 1):
        min_cuts.append(bisect_left(offsets, offsets[min_cuts[-1]] - capacity))
    cuts = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = offsets[cuts[-1]]
        target = start + (offsets[-1] - start) // (remaining_shards + 1)
        max_cut = min(
            bisect_right(offsets, start + capacity) - 1, last - remaining_shards
        )
        upper = bisect_left(offsets, target)
        nearest = upper - (offsets[upper] - target > target - offsets[upper - 1] >= 0)
        cuts.append(
            min(max(nearest, min_cuts[remaining_shards], cuts[-1] + 1), max_cut)
        )
    return cuts[1:]


def _shard_for_key(key: Column, boundaries: list[int]) -> Column:
    """Return the shard index: the number of ``boundaries`` at or below ``key``, found by binary search."""
    boundary_array = _array_literal(boundaries, "array<bigint>")
    strides = F.lit(
        [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
