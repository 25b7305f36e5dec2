"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A set of n shingles can only match sets that contain at least T = ceil(threshold * n) of them, so the join
is a T-occurrence search over an inverted index. Spark partitions the search into tiles of bounded size:

1. Identical sets are deduplicated.
2. A prefilter drops sets with more than n - T shingles found in no other set, which removes most sets.
3. Sets of equal size that differ only in such unique shingles, like pages from one template, have the same
   overlap with every other set. Each group of equivalent sets is reduced to one representative (``head``).
4. Representatives are assigned to blocks, with neighbours co-located. Two matching sets share one of the
   n - T + 1 shortest posting lists of each (prefix filtering), so a set only probes blocks with those lists.
5. ``inverted_lists`` searches a block for each set that probes it. A tile emits a spanning forest and
   link counts rather than the matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.inverted_lists import InvertedIndex
from partnerledger.llm.text_joins import join_texts
from partnerledger.llm.texts import bucket_count, document_sort_key, text_bytes
from partnerledger.llm.word_arrays import group_by_bucket, batch_by_size, split_words
from partnerledger.operators.graphs import component_roots
from partnerledger.operators.joins import lookup_join
from partnerledger.operators.ordering import with_running_totals
from partnerledger.sources.scratch import materialize

# Columns for the two halves of a 128-bit digest: of the full set, and of the shingles it shares with other sets.
DIGEST = ["digest", "digest_end"]
SHARED_DIGEST = ["shared_digest", "shared_digest_end"]
SIGNATURE_COLUMNS = ["n_shingles", *DIGEST]
LINKS_SCHEMA = "member bigint, partner bigint, links bigint"
SHINGLES_PER_BUCKET = 2_000_000

# Fixed per-set overhead added to its shingle count. Limits the number of tiny sets in a block.
SET_WEIGHT = 256

# Pads short texts to the length of one shingle. Cannot occur in valid UTF-8.
PADDING_TOKEN = b" \xff"

# Sentinel owner used by the prefilter for a shingle known to be in multiple sets.
MULTIPLE_OWNERS = 0

# Sentinel component for a posting list that spans multiple components within a block.
MIXED_COMPONENTS = -1


def find_jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_size: int = 2**19,
    count_links: bool = True,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Each text becomes the set of 64-bit hashes of its ``shingle_words``-word shingles, with A-Z lowercased;
    a shorter text is a single shingle. Two rows are linked if their Jaccard similarity is at least
    ``percent`` percent. ``n_links`` counts the other rows linked to a row, including exact duplicates, and
    ``component_id`` is the smallest id in its connected component. ``block_size`` bounds the number of
    shingles indexed per block and does not affect the result.

    Near-duplicates that differ only in unique shingles, such as a serial number, are searched once.
    Counting links in a cluster that differs in shared shingles takes quadratic time in the cluster size.
    With ``count_links=False``, ``n_links`` is omitted and the same components are found in linear time.

    A text that is null or has no words has an empty set and no links. Duplicate rows are kept and linked
    to each other. ``component_id`` is null only if every id in the component is null. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 100 percent"
        )
    texts = docs.select(
        "doc_id", document_sort_key().alias("document"), text_bytes().alias("text")
    )
    signature = _set_signature(shingle_words).alias("outline")
    doc_signatures = materialize(
        texts.select("doc_id", "document", signature).select(
            "doc_id", "document", "outline.*"
        )
    )
    min_keys = (F.min(name).alias(name) for name in ("doc_id", "document"))
    sets = materialize(
        doc_signatures.filter("n_shingles > 0")
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(*min_keys, F.count("*").alias("copies"))
    )

    members = _prefilter_sets(texts, sets, shingle_words, percent).withColumn(
        "member", F.monotonically_increasing_id()
    )
    members = materialize(members)
    member_texts = join_texts(texts, members.select("document", "member"), "document")
    shingled = materialize(
        member_texts.select("member", _shingles(shingle_words)).dropDuplicates(
            ["member"]
        )
    )
    candidates = materialize(_find_candidates(members, shingled, percent))
    equivalent_sets = materialize(_group_equivalent_sets(candidates, percent))
    filed = _assign_blocks(candidates, equivalent_sets, block_size)
    postings = filed.select("member", "block", F.explode("short").alias("shingle"))

    def find_links(visits: DataFrame, at_home: bool) -> DataFrame:
        tiles = (
            _tiles(filed, visits, block_size, at_home)
            .join(shingled, "member")
            .groupBy("home", "lane")
        )
        return materialize(
            tiles.applyInArrow(
                lambda tile: _find_tile_links(tile, percent), LINKS_SCHEMA
            )
        )

    links = find_links(
        _route_probes(postings, first_only=not count_links), at_home=True
    )
    if not count_links:
        links = links.union(
            find_links(
                _route_cross_component_probes(postings, _find_roots(links)),
                at_home=False,
            )
        )

    set_components = sets.join(
        _assign_components(members, equivalent_sets, links), DIGEST, "left"
    ).selectExpr(
        *DIGEST,
        "coalesce(component_id, doc_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    doc_components = lookup_join(
        doc_signatures, set_components, DIGEST, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return doc_components if count_links else doc_components.drop("n_links")


def _min_overlap(percent: int) -> Column:
    """Return T, the minimum number of shingles a set must share with any set it is linked to."""
    return F.expr(f"(n_shingles * {percent} + 99) div 100")


def _shingle_sets(texts: Iterable[pa.Scalar], width: int) -> Iterator[list[np.ndarray]]:
    """Yield the sorted, distinct shingle hashes of each text, in batches of a few megabytes of text."""

    def pad(text: bytes) -> bytes:
        word_count = len(text.split(None, width))
        return text + PADDING_TOKEN * (width - word_count) if word_count else text

    for batch in batch_by_size(pad(text.as_py().lower()) for text in texts):
        words = split_words(batch)
        for hashes in words.runs(width):
            shingles = hashes.view(np.int64)
        spans = pairwise(words.bounds.tolist())
        sorted_shingles = (
            np.sort(shingles[start : max(end - width + 1, start)])
            for start, end in spans
        )
        yield [
            np.append(values[:-1][values[:-1] != values[1:]], values[-1:])
            for values in sorted_shingles
        ]


def _shingles(width: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(chain.from_iterable(_shingle_sets(texts, width))), pa.list_(pa.int64())
        )

    return compute_shingles("text").alias("shingles")


def _set_signature(width: int) -> Column:
    """Return the size and digest of a text's shingle set. The set is not stored, as it is larger than the text."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in SIGNATURE_COLUMNS))
    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = [
            (len(shingles), *_digest(shingles))
            for shingles in chain.from_iterable(_shingle_sets(texts, width))
        ]
        return pa.array(
            signatures, pa.struct(dict.fromkeys(SIGNATURE_COLUMNS, pa.int64()))
        )

    return compute_signatures("text")


def _digest(shingles: np.ndarray) -> list[int]:
    return np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64).tolist()


def _prefilter_sets(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Keep the sets that may have a link. Only provably unique shingles count against a set, so no match is lost.

    A set's overlap margin starts at minus its deficit: the number of its sampled shingles that must be
    shared. Postings are bucketed by shingle, and each shared shingle adds one to its set's margin. The
    partial margins are then bucketed by set and summed.
    """
    buckets = bucket_count(
        sets, F.col("n_shingles") * F.col("copies"), SHINGLES_PER_BUCKET
    )
    emit_postings = partial(
        _partition_postings, width=width, percent=percent, buckets=buckets
    )
    postings = texts.select("text").mapInArrow(
        emit_postings, "bucket bigint, owners array<bigint>, marks array<int>"
    )
    margins = postings.groupBy("bucket").applyInArrow(
        lambda bucket: _sum_overlap_margins(bucket, buckets),
        "bucket bigint, owners array<bigint>, amounts array<bigint>",
    )
    return sets.join(
        margins.groupBy("bucket").applyInArrow(
            _filter_by_overlap_margin, "digest bigint"
        ),
        "digest",
        "left_semi",
    )


def _partition_postings(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, buckets: int
) -> Iterator:
    """Yield bucketed pairs of a set's digest and either a 31-bit shingle hash or the bitwise NOT of its deficit.

    Shingles are sampled by hash, at twice the fraction of unique shingles that a linked set may have. To
    avoid bucket skew from heavily duplicated texts or passages, a task emits each set only once, and
    likewise each shingle it knows to be shared, reducing the deficit of the sets that contain it.
    """
    seen_digests = set()
    known_shared = np.empty(0, np.int64)
    for set_batch in _shingle_sets(
        chain.from_iterable(batch["text"] for batch in batches), width
    ):
        if not (
            sets := {
                digest: hashes
                for hashes in set_batch
                if (digest := _digest(hashes)[0]) not in seen_digests
            }
        ):
            continue
        seen_digests.update(sets)
        digests = np.fromiter(sets, np.int64)
        sizes = np.array([len(hashes) for hashes in sets.values()])
        shingles = np.concatenate(list(sets.values()))
        is_sampled = (shingles >> 32) % 100 <= 2 * (100 - percent)
        shingles = shingles[is_sampled]
        set_ids = np.repeat(np.arange(len(sets)), sizes)[is_sampled]

        is_unknown = ~pc.is_in(shingles, pa.array(known_shared)).to_numpy(
            zero_copy_only=False
        )
        shingles = shingles[is_unknown]
        set_ids = set_ids[is_unknown]
        is_unique = ~_is_shared_shingle(shingles, set_ids)
        newly_shared = np.unique(shingles[~is_unique])
        known_shared = np.append(known_shared, newly_shared)[-SHINGLES_PER_BUCKET:]

        max_unique = sizes * (100 - percent) // 100
        deficits = np.maximum(
            np.bincount(set_ids[is_unique], minlength=len(sets)) - max_unique, 0
        )
        emitted = np.append(shingles[is_unique], newly_shared)
        owners = np.concatenate(
            [
                digests[set_ids[is_unique]],
                np.full(len(newly_shared), MULTIPLE_OWNERS),
                digests,
            ]
        )
        payloads = np.append(emitted >> 32 & 2**31 - 1, ~deficits).astype(np.int32)
        yield pa.record_batch(
            group_by_bucket(
                np.append(emitted, digests) % buckets, owners=owners, marks=payloads
            )
        )


def _sum_overlap_margins(bucket: pa.Table, buckets: int) -> pa.Table:
    """Compute each set's partial overlap margin in one bucket of postings. Hash collisions can only increase it."""
    owners, payloads = _flatten_columns(bucket, "owners", "marks")
    affects_margin = ((payloads < 0) | _is_shared_shingle(payloads, owners)) & (
        owners != MULTIPLE_OWNERS
    )
    owners, margins = _sum_by_owner(
        owners[affects_margin], np.where(payloads < 0, -~payloads, 1)[affects_margin]
    )
    return pa.table(group_by_bucket(owners % buckets, owners=owners, amounts=margins))


def _filter_by_overlap_margin(bucket: pa.Table) -> pa.Table:
    owners, margins = _sum_by_owner(*_flatten_columns(bucket, "owners", "amounts"))
    return pa.table({"digest": owners[margins >= 0]})


def _flatten_columns(bucket: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(bucket[name]).to_numpy() for name in names]


def _sum_by_owner(
    owners: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_owners, inverse = np.unique(owners, return_inverse=True)
    return unique_owners, np.bincount(inverse, amounts).astype(np.int64)


def _is_shared_shingle(shingles: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return a mask of the (shingle, owner) pairs whose shingle also occurs with another owner."""
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    reference_owner = np.zeros_like(owners)
    is_shared = np.zeros(len(owners), bool)
    reference_owner[codes] = owners
    is_shared[codes[reference_owner[codes] != owners]] = True
    return is_shared[codes]


def _find_candidates(
    members: DataFrame, shingled: DataFrame, percent: int
) -> DataFrame:
    """Return the members with enough shared shingles to match, with the count and 128-bit digest of those shingles.

    ``short`` is the member's prefix: the shingles with the shortest posting lists. ``neighbour`` is the
    smallest member id in any of those lists.
    """
    postings = shingled.select("member", F.explode("shingles").alias("shingle"))
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("member").alias("first")
    )
    lists_by_length = F.sort_array(
        F.collect_list(F.struct("length", "shingle", "first"))
    ).alias("lists")
    shared = (
        lookup_join(postings, list_stats.filter("length > 1"), "shingle")
        .groupBy("member")
        .agg(lists_by_length)
    )
    prefix_length = F.size("lists") - _min_overlap(percent) + 1
    prefix = F.slice("lists", 1, prefix_length.cast("int"))
    return (
        shared.join(members, "member")
        .filter(prefix_length > 0)
        .select(
            "member",
            "copies",
            "n_shingles",
            F.size("lists").cast("bigint").alias("n_shared"),
            *(
                F.xxhash64(F.lit(name), "lists.shingle").alias(name)
                for name in SHARED_DIGEST
            ),
            prefix["shingle"].alias("short"),
            F.array_min(prefix["first"]).alias("neighbour"),
        )
    )


def _group_equivalent_sets(candidates: DataFrame, percent: int) -> DataFrame:
    """Map each member to the representative (``head``) of the sets with the same size and shared shingles.

    ``rows`` is the group's total row count, and ``inner_links`` counts links to rows of its other sets.
    Sets in a group overlap in exactly their shared shingles, so either all of them are linked or none are.
    """
    group_keys = ["n_shingles", "n_shared", *SHARED_DIGEST]
    representatives = candidates.groupBy(*group_keys).agg(
        F.min("member").alias("head"), F.sum("copies").alias("rows")
    )
    inner_links = f"if(100 * n_shared >= {percent} * (2 * n_shingles - n_shared), rows - copies, 0) AS inner_links"
    return lookup_join(candidates, representatives, group_keys).selectExpr(
        "member", "head", "rows", inner_links
    )


def _assign_blocks(
    candidates: DataFrame, equivalent_sets: DataFrame, block_size: int
) -> DataFrame:
    """Assign each representative an offset (``place``) and ``block``. Sorting by neighbour co-locates near-duplicates."""
    representatives = (
        equivalent_sets.filter("member = head")
        .selectExpr("member", "rows AS copies")
        .join(candidates.drop("copies"), "member")
    )
    weighted = representatives.selectExpr(
        "member", "copies", "short", "neighbour", f"n_shingles + {SET_WEIGHT} AS weight"
    )
    with_offsets = with_running_totals(
        weighted, [], ["neighbour", "member"], place=F.col("weight")
    )
    return materialize(
        with_offsets.withColumn("block", F.expr(f"(place - weight) div {block_size}"))
    )


def _route_probes(postings: DataFrame, first_only: bool) -> DataFrame:
    """Join each prefix posting to every block (``home``) with a posting for its shingle, or only to the first."""
    if first_only:
        return lookup_join(
            postings,
            postings.groupBy("shingle").agg(F.min("block").alias("home")),
            "shingle",
        )
    return lookup_join(
        postings, postings.selectExpr("shingle", "block AS home").distinct(), "shingle"
    )


def _route_cross_component_probes(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Route like ``_route_probes``, but skip blocks where the posting list contains only the probe's own component."""
    with_roots = lookup_join(postings, roots, "member", "left").withColumn(
        "root", F.coalesce("root", "member")
    )
    single_root = (
        F.when(F.min("root") == F.max("root"), F.min("root"))
        .otherwise(MIXED_COMPONENTS)
        .alias("residents")
    )
    target_blocks = materialize(
        with_roots.groupBy("shingle", F.col("block").alias("home")).agg(single_root)
    )
    cross_component = lookup_join(
        with_roots, target_blocks.drop("home").distinct(), "shingle"
    ).filter("residents != root")
    return lookup_join(cross_component, target_blocks, ["shingle", "residents"])


def _tiles(
    filed: DataFrame, visits: DataFrame, block_size: int, at_home: bool
) -> DataFrame:
    """Return one row per member and tile in which it is ``indexed``, a probe (``asks``) or both.

    ``filed`` holds the block assignments and ``visits`` the routed probes. A member probes the earlier
    blocks it is routed to and, if ``at_home``, its own. A heavily probed block is replicated across enough
    salt values (``lane``) to give each about one block's worth of probes.
    """
    earlier_blocks = visits.filter("home < block").select("member", "home").distinct()
    visits = earlier_blocks.union(filed.select("member", "block"))
    visits = materialize(
        visits.join(
            filed.select("member", "copies", "weight", "place", "block"), "member"
        )
    )
    member_salt = F.pmod(F.xxhash64("member"), "lanes")
    is_indexed = F.col("home") == F.col("block")
    is_probe = ~is_indexed | F.lit(at_home)
    salt_counts = (
        visits.filter(is_probe)
        .groupBy("home")
        .agg(F.ceil(F.sum("weight") / (2 * block_size)).alias("lanes"))
    )
    salts = F.when(is_indexed, F.sequence(F.lit(0), F.col("lanes") - 1)).otherwise(
        F.array(member_salt)
    )
    salted = lookup_join(visits, salt_counts, "home").withColumn(
        "lane", F.explode(salts)
    )
    role_flags = (
        is_indexed.alias("indexed"),
        (is_probe & (F.col("lane") == member_salt)).alias("asks"),
    )
    return salted.select("home", "lane", "member", "copies", "place", *role_flags)


def _find_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked member of a tile, with a ``partner`` in the same component and its number of linked rows.

    Sorting by ``place`` puts the indexed members first. Each probe searches only the members before it,
    so every link is found exactly once.
    """
    tile = tile.sort_by("place").combine_chunks()
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    members, copies, is_indexed, is_probe = (
        tile[name].to_numpy() for name in ("member", "copies", "indexed", "asks")
    )
    sizes = np.array([len(hashes) for hashes in sets])
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    index = InvertedIndex(sets[: is_indexed.sum()])
    for probe in np.flatnonzero(is_probe).tolist():
        matches, overlaps = index.search(
            sets[probe], (len(sets[probe]) * percent + 99) // 100, among=probe
        )
        matches = matches[
            100 * overlaps >= percent * (sizes[probe] + sizes[matches] - overlaps)
        ]
        if len(matches):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            roots[probe] = min_root = roots[matches].min()
            if roots[matches].max() > min_root:
                roots[np.isin(roots, roots[matches])] = min_root
    return pa.table(
        {"member": members, "partner": members[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``member`` to its ``root``, the smallest member id in its connected component."""
    edges = links.filter("member != partner").selectExpr(
        "greatest(member, partner) AS node", "least(member, partner) AS root"
    )
    return component_roots(edges).withColumnRenamed("node", "member")


def _assign_components(
    members: DataFrame, equivalent_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the digest, ``component_id`` and ``links`` count of each set that is linked to a different set."""
    representative_links = (
        links.groupBy("member")
        .agg(F.sum("links").alias("links"))
        .join(_find_roots(links), "member", "left")
    )
    member_links = lookup_join(
        equivalent_sets,
        representative_links.withColumnRenamed("member", "head"),
        "head",
        "left",
    ).selectExpr(
        "member",
        "inner_links + coalesce(links, 0) AS links",
        "coalesce(root, head) AS root",
    )
    linked_members = materialize(
        member_links.filter("links > 0").join(
            members.select("member", *DIGEST, "doc_id"), "member"
        )
    )
    component_ids = linked_members.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(linked_members, component_ids, "root").select(
        *DIGEST, "component_id", "links"
    )
