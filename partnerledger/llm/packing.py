"""Best-fit packing of documents into training sequences, subject to conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The pieces are hash-partitioned into batches of a few thousand, which spreads a large
source or duplicate cluster across all batches, and each batch is packed independently. No text is
shuffled until ``build_packed_sequences`` is used.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.texts import document_sort_key, word_count, words
from partnerledger.operators.joins import lookup_join
from partnerledger.sources.scratch import materialize


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence limits on tokens and sources. Source pairs in ``kept_apart`` may not share a sequence."""

    capacity: int = 2048
    max_sources: int = 4
    kept_apart: tuple[tuple[str, str], ...] = ()

    def __post_init__(self):
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("a sequence must have room for one token and one source")


def pack_documents(
    docs: DataFrame,
    limits: PackingLimits = PackingLimits(),
    size: Column | None = None,
    cluster: Column | None = None,
    batch_pieces: int = 4096,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``, ``source``) into pieces and assign each piece to a sequence.

    ``size`` is a document's token count and defaults to its word count. ``cluster`` is its duplicate
    cluster id, such as a SimHash ``component_id``; if null or omitted, identical texts form a cluster.
    No sequence contains two pieces from the same cluster.

    Returns ``doc_id``, ``text_hash``, ``source``, ``cluster_id``, ``copy``, the piece's ``start`` in
    the document and ``length``, its ``sequence_id``, its ``offset`` in the sequence and the ``capacity``.
    Sequence ids are not contiguous. The result is independent of row order and partitioning.

    Duplicate rows are all packed, as ``copy`` 0, 1 and so on. Null is treated as a separate source, and
    null ids are kept. A document without tokens, such as a null text, gets one row of length 0 and no
    sequence. Other columns are ignored, and empty input gives empty output.
    """
    text_hash = document_sort_key()["text_hash"]
    doc_metadata = materialize(
        docs.select(
            "doc_id",
            text_hash.alias("text_hash"),
            "source",
            (
                text_hash
                if cluster is None
                else F.coalesce(cluster.cast("bigint"), text_hash)
            ).alias("cluster_id"),
            F.greatest(
                word_count("text") if size is None else size.cast("bigint"), F.lit(0)
            ).alias("size"),
        )
        .groupBy("doc_id", "text_hash", "source", "cluster_id", "size")
        .agg(F.count("*").alias("copies"))
    )
    starts = _piece_offsets(F.col("size"), limits.capacity)
    piece_count = (
        doc_metadata.agg(F.sum(F.col("copies") * F.size(starts))).first()[0] or 0
    )
    pieces = (
        doc_metadata.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        .withColumn("start", F.explode(starts))
        .withColumn(
            "length", F.least(F.col("size") - F.col("start"), F.lit(limits.capacity))
        )
        .drop("size", "copies")
    )
    null_bigint = F.lit(None).cast("bigint")
    empty_pieces = pieces.filter("length = 0").withColumns(
        {"sequence_id": null_bigint, "offset": null_bigint}
    )

    def pack_batch(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        batch = _sort_for_packing(batch.drop_columns("batch"), limits.capacity)
        columns = (
            batch[name].to_pylist() for name in ("length", "source", "cluster_id")
        )
        bin_ids, offsets = zip(*pack_best_fit(*columns, limits))
        sequence_ids = pa.array(
            [(key[0].as_py() << 32) + bin_id for bin_id in bin_ids], pa.int64()
        )
        return batch.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets, pa.int64())
        )

    batch_id = F.pmod(
        F.xxhash64(*pieces.columns), F.lit(piece_count // batch_pieces + 1)
    )
    batches = pieces.filter("length > 0").withColumn("batch", batch_id).groupBy("batch")
    packed_pieces = batches.applyInArrow(pack_batch, empty_pieces.schema.toNullable())
    return packed_pieces.union(empty_pieces).withColumn(
        "capacity", F.lit(limits.capacity)
    )


def build_packed_sequences(
    docs: DataFrame, placements: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build one row per sequence: ``sequence_id``, ``tokens``, and the ``doc_ids`` and ``offsets`` of its pieces.

    ``tokens`` must be the array that ``size`` counted during packing, and defaults to the words.
    Documents are split before the shuffle, so no row is larger than a sequence.
    """
    packed_pieces = materialize(
        placements.filter("length > 0").withColumn(
            "piece", F.struct("doc_id", "text_hash", "start")
        )
    )
    capacity = packed_pieces.agg(F.max("capacity")).first()[0] or 1
    text_hash = document_sort_key()["text_hash"]
    tokens = words("text") if tokens is None else tokens
    piece_tokens = (
        docs.select("doc_id", text_hash.alias("text_hash"), tokens.alias("tokens"))
        .withColumn(
            "start",
            F.explode(_piece_offsets(F.size("tokens").cast("bigint"), capacity)),
        )
        .selectExpr(
            "struct(doc_id, text_hash, start) AS piece",
            f"slice(tokens, int(start) + 1, {capacity}) AS tokens",
        )
    )
    sequences = (
        lookup_join(packed_pieces, piece_tokens.dropDuplicates(["piece"]), "piece")
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens"))).alias(
                "pieces"
            )
        )
    )
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.tokens) AS tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    limits: PackingLimits,
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset of each piece, choosing the tightest-fitting bin without a conflict.

    Open bins are sorted by free space, oldest first on ties, and track their sources and clusters as
    bitmasks. The search scans forward from the first bin with enough space.
    """
    source_bits = _assign_bit_masks(dict.fromkeys(sources))
    cluster_bits = _assign_bit_masks(
        cluster for cluster, count in Counter(clusters).items() if count > 1
    )
    conflict_masks = defaultdict(int)
    for source_a, source_b in limits.kept_apart:
        conflict_masks[source_a] |= source_bits.get(source_b, 0)
        conflict_masks[source_b] |= source_bits.get(source_a, 0)

    open_bins: list[tuple[int, int, int, int]] = []
    bin_count = 0
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        for position in range(bisect_left(open_bins, (length,)), len(open_bins)):
            free_space, bin_id, source_mask, cluster_mask = open_bins[position]
            conflict = (
                cluster_mask & cluster_bit or source_mask & conflict_masks[source]
            )
            if (
                not conflict
                and (source_mask | source_bit).bit_count() <= limits.max_sources
            ):
                del open_bins[position]
                break
        else:
            free_space = limits.capacity
            bin_id = bin_count
            source_mask = 0
            cluster_mask = 0
            bin_count += 1
        if free_space > length:
            insort(
                open_bins,
                (
                    free_space - length,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_id, limits.capacity - free_space


def _piece_offsets(size: Column, capacity: int) -> Column:
    """Return the start offsets of a document's pieces. An empty document still has one piece."""
    return F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(capacity))


def _sort_for_packing(pieces: pa.Table, capacity: int) -> pa.Table:
    """Sort pieces by descending length, prioritizing the cluster that leaves the most free space in its required bins."""
    tiebreakers = [
        (name, "ascending") for name in pieces.column_names if name != "length"
    ]
    pieces = pieces.sort_by([("length", "descending"), *tiebreakers])
    clusters = pieces["cluster_id"].to_pylist()
    free_space = Counter()
    for cluster, length in zip(clusters, pieces["length"].to_pylist()):
        free_space[cluster] += capacity - length
    priority_clusters = {
        cluster for cluster, space in free_space.most_common(1) if space > capacity
    }
    return pieces.take(
        sorted(
            range(len(clusters)),
            key=lambda index: clusters[index] not in priority_clusters,
        )
    )


def _assign_bit_masks(values: Iterable[Hashable]) -> dict[Hashable, int]:
    return {value: 1 << position for position, value in enumerate(values)}
