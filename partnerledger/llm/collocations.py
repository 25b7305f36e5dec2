"""Frequent phrase mining and ranking, using Toivonen's algorithm ("Sampling Large Databases for Association Rules", 1996).

Candidate phrases are mined from a sample at a lowered support threshold. A full pass then computes exact
counts for every phrase whose subphrases are all candidates: the candidates and their negative border. A
frequent phrase in the border means that longer frequent phrases may have been missed, so it is added to the
candidates and the next pass counts only the newly eligible phrases. This takes at most one pass per length.

Candidates are broadcast as a fixed-size bitmap. Hash collisions only cause extra phrases to be counted, so
the result is exact at any scale; a corpus that saturates the bitmap is simply counted in one pass.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.texts import bucket_count, text_bytes
from partnerledger.llm.word_arrays import (
    EncodedWords,
    group_by_bucket,
    chunk_at_spaces,
    batch_by_size,
    split_words,
)
from partnerledger.operators.joins import lookup_join
from partnerledger.operators.ordering import top_per_group
from partnerledger.operators.rows import union_by_name
from partnerledger.sources.scratch import materialize

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS, b"." * len(PHRASE_DELIMITERS)
).lower()
UNKNOWN_LANGUAGE = "und"

CANDIDATE_HASH_BITS = 27
BITMAP_PAGE_BYTES = 4096
TEXT_BYTES_PER_BUCKET = 8 * 2**20
ENTRIES_PER_SLICE = 100_000

# Lowers the sample's support threshold further, after scaling by the sample fraction.
SAMPLE_THRESHOLD_FACTOR = 0.8


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    sample_fraction: float = 0.25,
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    A-Z are lowercased, spaces and tabs separate words, and punctuation or a line break ends a phrase.
    ``n_words`` is the phrase length and ``count`` includes overlapping occurrences. The empty phrase holds
    the language's total word count. ``found_in`` is the number of the full pass that counted the phrase,
    and is the only column that depends on ``sample_fraction``.

    A null language becomes ``und`` and a null text is treated as empty. Duplicate rows are all counted.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a phrase must occur at least once, and be allowed at least two words"
        )
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_bytes().alias("text"),
    )
    buckets = bucket_count(texts, F.length("text"), TEXT_BYTES_PER_BUCKET)
    sample = texts.filter(
        F.pmod(F.xxhash64("text"), F.lit(2**20)) < sample_fraction * 2**20
    )
    sample_min_count = max(
        int(min_count * sample_fraction * SAMPLE_THRESHOLD_FACTOR), 1
    )
    candidates = broadcast(
        _build_bitmap(
            _count_candidate_phrases(
                sample, None, None, max_words - 1, sample_min_count, buckets
            )
        )
    )
    previous = None
    pass_results = []
    while True:
        frequent = materialize(
            _count_candidate_phrases(
                texts, candidates, previous, max_words, min_count, buckets
            )
        )
        pass_results.append(
            frequent.withColumn("found_in", F.lit(len(pass_results) + 1)).drop("slot")
        )
        expanded = candidates.value | _build_bitmap(
            frequent.filter(F.col("n_words") < max_words)
        )
        if np.array_equal(expanded, candidates.value):
            return union_by_name(*pass_results)
        candidates, previous = broadcast(expanded), candidates


def rank_collocations(
    phrases: DataFrame, top: int = 2000, nested_percent: int = 50
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language from ``find_frequent_phrases``, ranked by association score.

    A phrase with count ``a`` is split into left and right parts with counts ``l`` and ``r``. Its ``score``
    is the minimum of a * a / (l * r) over all splits, in integer millionths; ties use the first split.
    ``n`` is the language's total word count. A phrase is excluded if a longer phrase containing it has at
    least ``nested_percent`` percent of its count. ``rank`` orders by score, then count, then phrase bytes.
    """
    candidates = phrases.filter("n_words > 1").select(
        "lang", "phrase", "n_words", F.col("count").alias("a")
    )
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    for name, word_count in {
        "l": F.col("cut"),
        "r": F.col("cut") - F.col("n_words"),
    }.items():
        parts = phrases.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(name)
        )
        splits = lookup_join(
            splits.withColumn("part", _slice_phrase(word_count)),
            parts,
            ["lang", "part"],
        )
    score = F.expr(
        "1000000 * cast(a AS decimal(19)) * a div (cast(l AS decimal(19)) * r)"
    ).alias("score")
    scored = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )

    # Extending a phrase never increases its count, so checking one-word extensions is enough.
    subphrases = F.explode(
        F.array(
            _slice_phrase(F.col("n_words") - 1), _slice_phrase(1 - F.col("n_words"))
        )
    ).alias("phrase")
    extensions = (
        candidates.filter("n_words > 2")
        .select("lang", "a", subphrases)
        .groupBy("lang", "phrase")
    )
    with_extensions = scored.join(
        extensions.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    )
    non_nested = with_extensions.filter(
        f"longer IS NULL OR 100 * longer < {nested_percent} * a"
    ).select("*", "weakest.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = top_per_group(
        materialize(non_nested.drop("weakest", "longer", "cut")),
        ["lang"],
        order,
        top,
        "rank",
    )
    totals = phrases.filter("n_words = 0").select("lang", F.col("count").alias("n"))
    output_columns = (
        "lang",
        F.col("rank").cast("bigint"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )
    return ranked.join(totals, "lang").select(*output_columns)


def _slice_phrase(word_count: Column) -> Column:
    """Return the first ``word_count`` words of ``phrase``, or the last ones if it is negative."""
    return F.call_function(
        "substring_index", F.col("phrase"), F.lit(" "), word_count.cast("int")
    )


def _build_bitmap(phrases: DataFrame) -> np.ndarray:
    """Build a bitmap with each phrase's ``slot`` set. Spark's bitmaps are 1-based and split into pages."""
    slot = F.col("slot") + 1
    pages = phrases.filter("n_words > 0").groupBy(F.bitmap_bucket_number(slot))
    bitmap = np.zeros(2**CANDIDATE_HASH_BITS // 8, np.uint8)
    for page_number, bits in pages.agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot))
    ).collect():
        bitmap.reshape(-1, BITMAP_PAGE_BYTES)[page_number - 1] = np.frombuffer(
            bits, np.uint8
        )
    return bitmap


def _bitmap_slots(hashes: np.ndarray, lang: str) -> np.ndarray:
    return (
        (hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode())))
        >> (64 - CANDIDATE_HASH_BITS)
    ).view(np.int64)


def _count_candidate_phrases(
    texts: DataFrame,
    candidates: Broadcast | None,
    previous: Broadcast | None,
    max_words: int,
    min_count: int,
    buckets: int,
) -> DataFrame:
    """Count the frequent phrases whose subphrases are all in the ``candidates`` bitmap but not all in ``previous``.

    If ``candidates`` is None, every phrase is counted. Counts are pre-aggregated over batches of a few
    megabytes, so even the most common phrase shuffles only one entry per batch. Entries are bucketed by
    phrase hash.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = (candidates and candidates.value, previous and previous.value)
        for batch in batches:
            rows = sorted(
                zip(batch["lang"].to_pylist(), batch["text"]), key=itemgetter(0)
            )
            for lang, lang_rows in groupby(rows, itemgetter(0)):
                chunks = _chunk_texts(
                    (text.as_py() for _, text in lang_rows), max_words - 1
                )
                for chunk_batch in batch_by_size(chunks, lambda chunk: len(chunk[0])):
                    yield _pack_by_bucket(
                        _tally(chunk_batch, lang, *bitmaps, max_words), lang, buckets
                    )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for frequent in (
            _sum_bucket_counts(batches, min_count).combine_chunks().to_batches()
        ):
            yield _with_phrase_metadata(frequent, key[0].as_py(), max_words)

    packed = texts.mapInArrow(
        count_partition, "lang string, bucket bigint, phrases string, counts array<int>"
    )
    schema = "lang string, phrase string, n_words bigint, count bigint, slot bigint"
    return packed.groupBy("lang", "bucket").applyInArrow(merge_counts, schema)


def _pack_by_bucket(
    phrase_counts: pa.RecordBatch, lang: str, buckets: int
) -> pa.RecordBatch:
    """Pack ``_tally`` output into one row per bucket. Bucket ids use the smallest dtype, which NumPy sorts fastest."""
    bucket_ids = (phrase_counts["hash"].to_numpy() % buckets).astype(
        np.min_scalar_type(buckets)
    )
    packed = group_by_bucket(
        bucket_ids,
        phrases=phrase_counts["phrase"],
        counts=phrase_counts["count"].cast(pa.int32()),
    )
    packed["phrases"] = pc.binary_join(packed["phrases"], "\n")
    return pa.record_batch({"lang": pa.repeat(lang, len(packed["bucket"])), **packed})


def _sum_bucket_counts(batches: Iterator[pa.RecordBatch], min_count: int) -> pa.Table:
    """Return a bucket's frequent phrases and counts. Entries are buffered until they outnumber the aggregated rows."""
    buffered = []
    for batch in batches:
        if buffered and sum(map(len, buffered)) > 2 * len(buffered[0]):
            buffered = [_summed(buffered, 1)]
        entries = [
            pc.split_pattern(batch["phrases"], "\n").flatten(),
            batch["counts"].flatten().cast(pa.int64()),
        ]
        buffered.append(pa.table(entries, ["phrase", "count"]))
    return _summed(buffered, min_count)


def _summed(tables: list[pa.Table], min_count: int) -> pa.Table:
    """Return phrase totals of at least ``min_count``. Aggregating in slices by length keeps the hash table small."""
    entries, frequent = pa.concat_tables(tables), []
    slice_count = len(entries) // ENTRIES_PER_SLICE + 1
    slice_ids = pc.binary_length(entries["phrase"]).to_numpy() % slice_count
    for slice_id in range(slice_count):
        sums = (
            entries.filter(slice_ids == slice_id)
            .group_by("phrase", use_threads=False)
            .aggregate([("count", "sum")])
        )
        frequent.append(sums.filter(sums["count_sum"].to_numpy() >= min_count))
    return pa.concat_tables(frequent).rename_columns(["phrase", "count"])


def _chunk_texts(texts: Iterable[bytes], overlap: int) -> Iterator[tuple[bytes, int]]:
    """Yield normalized text chunks, each with its number of overlapping words. Delimiters become the token ``.``."""
    for text in texts:
        overlap_words = []
        for part in chunk_at_spaces(
            text.translate(NORMALIZATION_TABLE).replace(b".", b" . ")
        ):
            yield (chunk := b" ".join([*overlap_words, part])) + b" .", len(
                overlap_words
            )
            overlap_words = chunk.rsplit(None, overlap)[-overlap:]


def _tally(
    chunks: list[tuple[bytes, int]],
    lang: str,
    candidates: np.ndarray | None,
    previous: np.ndarray | None,
    max_words: int,
) -> pa.RecordBatch:
    """Return the ``phrase``, ``count`` and ``hash`` of each phrase in ``chunks`` that is eligible in this pass."""
    words = split_words([chunk for chunk, _ in chunks])
    is_word = words.codes != pc.index(words.spellings, ".").as_py()
    is_new = np.ones(len(is_word), bool)
    for start, (_, overlap) in zip(words.bounds, chunks):
        is_new[start : start + overlap] = False

    def extend_mask(
        mask: np.ndarray, bitmap: np.ndarray | None, slots: np.ndarray
    ) -> np.ndarray:
        """Mark the start of each (n+1)-gram whose two n-grams are both in ``mask`` and in the bitmap."""
        is_candidate = (
            mask
            if bitmap is None
            else mask & (bitmap[slots >> 3] >> (slots & 7) & 1 > 0)
        )
        return is_candidate[:-1] & is_candidate[1:]

    eligible = is_word
    counted = is_word & (previous is not None)
    batches = []
    if previous is None:
        batches.append(
            pa.record_batch(
                {
                    "phrase": [""],
                    "count": [(is_word & is_new).sum()],
                    "hash": np.zeros(1, "u8"),
                }
            )
        )
    for length, hashes in enumerate(words.runs(max_words), start=1):
        batches.append(
            _count_distinct_phrases(
                words,
                np.flatnonzero(eligible & ~counted & is_new[length - 1 :]),
                length,
                hashes,
            )
        )
        if length < max_words:
            slots = _bitmap_slots(hashes, lang)
            eligible = extend_mask(eligible, candidates, slots)
            counted = extend_mask(counted, previous, slots)
    return pa.concat_batches(batches)


def _count_distinct_phrases(
    words: EncodedWords, starts: np.ndarray, length: int, hashes: np.ndarray
) -> pa.RecordBatch:
    """Count the ``length``-word phrases at ``starts``, grouping by word codes before decoding to strings."""
    codes = {f"word {offset}": words.codes[starts + offset] for offset in range(length)}
    grouped = pa.table(codes | {"hash": hashes[starts]}).group_by(
        list(codes), use_threads=False
    )
    distinct = grouped.aggregate([("hash", "min"), ([], "count_all")])
    decoded = pc.binary_join_element_wise(
        *(words.spellings.take(distinct[name].to_numpy()) for name in codes), " "
    )
    return pa.record_batch(
        {
            "phrase": decoded,
            "count": distinct["count_all"].to_numpy(),
            "hash": distinct["hash_min"].to_numpy(),
        }
    )


def _with_phrase_metadata(
    frequent: pa.RecordBatch, lang: str, max_words: int
) -> pa.RecordBatch:
    """Add the language, word count and bitmap slot to each counted phrase."""
    words = split_words(frequent["phrase"])
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    slots = np.zeros(len(frequent), np.int64)
    for length, hashes in enumerate(words.runs(max_words), start=1):
        slots[lengths == length] = _bitmap_slots(
            hashes[starts[lengths == length]], lang
        )
    columns = {
        "lang": pa.repeat(lang, len(frequent)),
        "phrase": frequent["phrase"],
        "n_words": lengths,
    }
    return pa.record_batch(columns | {"count": frequent["count"], "slot": slots})
