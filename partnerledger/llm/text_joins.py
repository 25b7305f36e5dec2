"""Join a narrow lookup table, such as labels or removals, to documents while shuffling as little text as possible.

A small lookup table is broadcast. For a larger one, only a Bloom filter of its keys is broadcast, so only
documents that may match are shuffled. If the filter would be saturated, a regular join is used. The size
of the lookup table determines the strategy, and all three give the same result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.texts import unused_column_name
from partnerledger.operators.joins import flagged, lookup_join
from partnerledger.operators.rows import split, union_by_name
from partnerledger.sources.scratch import materialize

JOIN_TYPES = ("inner", "left", "left_anti")
MAX_BROADCAST_ENTRIES = 500_000

# Maximum number of 64-bit words in the Bloom filter, regardless of key count. Each key sets a few bits of one
# word. The false positive rate is about 1% at 5 million keys and about 50% at MAX_FILTER_KEYS.
FILTER_WORDS = 2**20
BITS_PER_KEY = 3
MAX_FILTER_KEYS = 32 * FILTER_WORDS


def join_texts(
    docs: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    entries: Column | None = None,
) -> DataFrame:
    """Join ``docs`` to ``lookup``, which must have one row per key. Supports ``inner``, ``left`` and ``left_anti``.

    For variable-size rows, ``entries`` is each row's weight toward the broadcast limit. Null keys never match.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"the join type must be one of {JOIN_TYPES}")
    lookup = materialize(lookup)
    total_entries = (
        lookup.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    )
    if total_entries <= MAX_BROADCAST_ENTRIES:
        return docs.join(F.broadcast(lookup), on, how)
    candidates, unmatched = split_by_bloom_filter(docs, lookup, on)
    if how == "inner":
        return lookup_join(candidates, lookup, on)
    if how == "left":
        return union_by_name(lookup_join(candidates, lookup, on, "left"), unmatched)
    # Spark would push a native anti-join below the Bloom filter and shuffle every text.
    flag_col = unused_column_name(docs, "found")
    return union_by_name(
        flagged(candidates, lookup.select(on), flag_col)
        .filter(~F.col(flag_col))
        .drop(flag_col),
        unmatched,
    )


def split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into rows that may match ``lookup`` and rows that definitely do not.

    ``lookup`` is read more than once, so it should be materialized.
    """
    if lookup.count() > MAX_FILTER_KEYS:
        return docs, docs.limit(0)
    # Cast to a common type, since equal numbers of different types hash differently.
    key = F.col(on).cast(docs.select(on).union(lookup.select(on)).schema[0].dataType)
    index_col = unused_column_name(docs, "word")
    bits_col = unused_column_name(docs, "held")
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))
    offsets = (
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(64)).cast("int")
        for seed in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, shift) for shift in offsets),
    )

    bloom_filter = lookup.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = docs.withColumn(index_col, word_index).join(
        F.broadcast(bloom_filter), index_col, "left"
    )
    candidates, unmatched = split(probed, F.col(bits_col).bitwiseAND(mask) == mask)
    return candidates.drop(index_col, bits_col), unmatched.drop(index_col, bits_col)
