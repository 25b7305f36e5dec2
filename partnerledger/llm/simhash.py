"""Group near-duplicate documents by their 64-bit SimHash (Charikar, 2002; Manku et al., 2007).

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``radius`` must agree on at
least one of any ``radius + 1`` disjoint sets of bits, so those sets serve as bucket keys. Oversized buckets
are split again the same way, which bounds bucket size without losing edges. Within each bucket,
``bit_slices`` compares 64 fingerprints at a time and emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.bit_slices import find_close_pairs, find_component_roots
from partnerledger.llm.text_joins import join_texts
from partnerledger.llm.texts import (
    document_sort_key,
    apply_text_udf,
    unused_column_name,
)
from partnerledger.operators.graphs import component_roots
from partnerledger.operators.joins import anti_join, lookup_join, semi_join
from partnerledger.sources.scratch import materialize

SEED = 42
SHINGLE_BATCH_SIZE = 65_535
BUCKET_KEY = ["mask", "bits"]
BIT_MASKS = [*(1 << position for position in range(63)), -1 << 63]


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash as a long: the bits set in the XXH64 of more than half the shingles, duplicates included.

    ASCII letters are lowercased. A text shorter than a shingle forms one shingle, and one with no words gives zero.
    """
    return apply_text_udf(
        partial(_simhash, shingle_words=shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is identified
    by its minimum ``doc_id``. ``bucket_size`` limits the work per bucket and does not affect the result.

    Texts that are null or have no words get fingerprint zero, which is linked like any other. Duplicate
    rows are preserved. ``component_id`` is null only if every id in the component is null. Texts are
    never truncated, other columns are ignored, and empty input gives empty output.
    """
    components = _assign_components(docs, shingle_words, radius, bucket_size)
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    hex_hash = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return lookup_join(components, component_ids, "root").select(
        "doc_id", hex_hash.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each group from ``find_near_duplicate_groups``.

    Duplicate rows are reduced to one. Ties on id are broken by text hash, and null ids sort last.
    No text is shuffled unless there are too many duplicates to broadcast; see ``join_texts``.
    """
    key = unused_column_name(docs, "document")
    components = _assign_components(docs, shingle_words, radius, bucket_size)
    members = materialize(
        components.groupBy("root", F.col("document").alias(key)).count()
    )
    ranked = lookup_join(
        members, members.groupBy("root").agg(F.min(key).alias("first")), "root"
    )
    is_first = F.col(key) == F.col("first")
    is_duplicated = F.col("count") > 1
    keyed = docs.withColumn(key, document_sort_key())
    unique_docs = join_texts(
        keyed, ranked.filter(~is_first | is_duplicated).select(key), key, "left_anti"
    )
    duplicated_docs = join_texts(
        keyed, ranked.filter(is_first & is_duplicated).select(key), key
    )
    return unique_docs.unionByName(duplicated_docs.dropDuplicates([key])).drop(key)


def find_hamming_components(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the minimum of its connected component.

    Fingerprints within Hamming distance ``radius`` are linked.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "the radius must not be negative, and a bucket must hold 2 ** radius fingerprints"
        )
    buckets = _assign_buckets(
        materialize(fingerprints.select("fingerprint").dropna().distinct()),
        radius,
        bucket_size,
    )
    partitioned = buckets.repartition(*BUCKET_KEY).sortWithinPartitions(
        *BUCKET_KEY, "fingerprint"
    )
    edges = partitioned.mapInArrow(
        partial(_find_links, radius=radius), "node bigint, root bigint"
    )
    return component_roots(edges).withColumnRenamed("node", "fingerprint")


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's fingerprint, with the minimum fingerprint of its component as ``root``."""
    fingerprint = simhash("text", shingle_words)
    hashed = materialize(
        docs.select(
            "doc_id",
            document_sort_key().alias("document"),
            fingerprint.alias("fingerprint"),
        )
    )
    with_roots = lookup_join(
        hashed,
        find_hamming_components(hashed, radius, bucket_size),
        "fingerprint",
        "left",
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(length)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(digests, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - length + 1).tobytes(),
        "big",
        signed=True,
    )


def _assign_buckets(fingerprints: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Bucket fingerprints by ``mask`` and masked ``bits`` so that any two within ``radius`` share a bucket.

    Only the masks of oversized buckets are collected, and their number depends on the radius, not the data.
    """
    rows = _split_buckets(
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")), [0], radius
    )
    finalized = []
    while True:
        oversized = materialize(
            rows.groupBy(*BUCKET_KEY)
            .count()
            .filter(F.col("count") > max_size)
            .select(*BUCKET_KEY)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finalized, rows)
        finalized.append(anti_join(rows, oversized))
        rows = materialize(_split_buckets(semi_join(rows, oversized), masks, radius))


def _split_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each row into ``radius + 1`` child masks, distributing the unmasked bits among them round-robin."""
    child_masks = {}
    for mask in masks:
        unmasked_bits = [bit for bit in BIT_MASKS if not mask & bit]
        child_masks[mask] = [
            f"{mask + sum(unmasked_bits[start :: radius + 1])}L"
            for start in range(radius + 1)
        ]
    map_entries = ", ".join(
        f"{mask}L, array({', '.join(children)})"
        for mask, children in child_masks.items()
    )
    exploded = df.selectExpr(
        "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
    )
    if len(set().union(*child_masks.values())) < len(masks) * (radius + 1):
        exploded = exploded.distinct()
    return exploded.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root fingerprint to the minimum of its connected component within the bucket."""
    for fingerprints, ends in _align_batches_to_buckets(batches):
        roots = fingerprints[
            find_component_roots(
                len(fingerprints), *find_close_pairs(fingerprints, ends, radius)
            )
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            {"node": fingerprints[is_non_root], "root": roots[is_non_root]}
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on bucket boundaries, yielding fingerprints and the end offset of each one's bucket."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch[name].to_numpy() for name in ("fingerprint", *BUCKET_KEY)]]
        )
        ends = np.flatnonzero((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)) + 1
        last_boundary = ends.max(initial=0)
        yield rows[0, :last_boundary], np.repeat(ends, np.diff(ends, prepend=0))
        pending = rows[:, last_boundary:]
    yield pending[0], np.full(pending.shape[1], pending.shape[1])
