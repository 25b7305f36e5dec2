"""BM25 ranking of a corpus against a set of query items, without indexing the documents.

All query terms are added to one Aho-Corasick automaton, padded with spaces so that only whole terms
match. Texts are scanned twice within their partitions: once for document frequencies and once for
scoring. Each task keeps the top-k documents per item, so only those hits are shuffled, never the texts.
"""

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.texts import MAX_DOC_ID, null_to_empty, text_bytes
from partnerledger.llm.word_arrays import chunk_at_spaces
from partnerledger.operators.ordering import with_running_totals, top_per_group
from partnerledger.operators.rows import union_by_name
from partnerledger.sources.scratch import materialize

# Any non-alphanumeric ASCII character is a term delimiter.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Serializing the automaton recurses over its depth, so longer terms are replaced by their digests.
MAX_TERM_BYTES = 1000
LONG_TERM_PATTERN = re.compile(rb"(?<![^ ])[^ ]{%d,}" % (MAX_TERM_BYTES + 1))

# Sentinel keys for corpus totals, counted alongside the term ids, which start at 0.
DOCUMENTS, OCCURRENCES = -1, -2
HITS_SCHEMA = "item bigint, doc_id bigint, score bigint"
NULL_ID = MAX_DOC_ID + 1
MERGE_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that summation order cannot affect ranks. k1 is in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: int, doc_count: int) -> int:
        return math.floor(1000 * math.log((2 * doc_count + 2) / (2 * doc_freq + 1)))

    def saturated(
        self, term_freqs: np.ndarray, doc_length: int, doc_count: int, total_terms: int
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, in millionths of each term's weight."""
        length_norm = (
            100
            - self.b_percent
            + self.b_percent * doc_length * doc_count // total_terms
        )
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_norm)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    scorer: Bm25 = Bm25(),
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each of ``items`` (``item_id``, ``text``).

    Texts are tokenized on ASCII punctuation, spaces and control characters, with A-Z lowercased. Each
    distinct term of an item counts once. Only positive scores are ranked, with ties broken by ascending
    id, nulls last. Each automaton holds up to ``block_bytes`` of terms plus one more item; additional
    blocks require additional scans but do not affect the result.

    Null texts have no terms, and documents without terms are not counted. Duplicate documents are counted
    and ranked separately. Items with the same id, including null, are merged into one. Texts are never
    truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    if top < 1:
        raise ValueError("at least one document must be asked for")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    item_blocks = _assign_blocks(items, block_bytes)
    hits = [spark.createDataFrame([], f"{HITS_SCHEMA}, rank int").limit(0)]
    for (block,) in item_blocks.select("block").distinct().collect():
        term_index = _build_automaton(
            item_blocks.filter(F.col("block") == block)
            .select("item", "terms")
            .toArrow()
        )
        index_bc = spark.sparkContext.broadcast(term_index)
        hits.append(
            materialize(
                _merge_top_hits(
                    _score_documents(
                        texts,
                        index_bc,
                        _compute_corpus_stats(texts, index_bc),
                        scorer,
                        top,
                    ),
                    top,
                )
            )
        )
        index_bc.unpersist()
    return (
        union_by_name(*hits)
        .join(item_blocks.select("item", "item_id"), "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def _assign_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Assign a ``block`` to each item that has ``terms``. The running byte total serves as its ``item`` key."""
    lowercased = F.translate(null_to_empty("text"), ascii_uppercase, ascii_lowercase)
    terms = items.select(
        "item_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)).alias(
            "term"
        ),
    ).distinct()
    item_terms = terms.groupBy("item_id").agg(
        F.collect_list(F.col("term").cast("binary")).alias("terms"),
        F.sum(F.octet_length("term") + 1).alias("bytes"),
    )
    with_offsets = with_running_totals(item_terms, [], ["item_id"], item=F.col("bytes"))
    return materialize(
        with_offsets.withColumn("block", F.expr(f"(item - bytes) div {block_bytes}"))
    )


def _build_automaton(block: pa.Table) -> dict:
    """Build an ``automaton`` that emits term ids. Term ``t`` maps to the items at ``holders[starts[t]:starts[t + 1]]``."""
    postings = defaultdict(list)
    for item_index, terms in enumerate(block["terms"].to_pylist()):
        for term in terms:
            postings[term].append(item_index)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(postings):
        automaton.add_word(_encode_terms(term, shorten=True), term_id)
    automaton.make_automaton()
    return {
        "automaton": automaton,
        "shorten": max(map(len, postings)) > MAX_TERM_BYTES,
        "holders": np.concatenate(list(postings.values())),
        "starts": np.cumsum([0, *map(len, postings.values())]),
        "items": block["item"].to_pylist(),
    }


def _encode_terms(text: bytes, shorten: bool) -> str:
    """Decode terms as Latin-1 and pad with spaces. Digests of long terms start with ``#``, which no term contains."""
    if shorten:
        text = LONG_TERM_PATTERN.sub(
            lambda match: b"#" + xxhash.xxh3_128_hexdigest(match[0]).encode(), text
        )
    return f" {text.decode('latin-1')} "


def _count_terms(text: bytes, term_index: dict) -> tuple[int, Counter]:
    """Return the text's length in terms and the frequency of each term the automaton matches."""
    doc_length, term_freqs = 0, Counter()
    for chunk in chunk_at_spaces(text.translate(NORMALIZATION_TABLE)):
        doc_length += len(chunk.split())
        term_freqs.update(
            map(
                itemgetter(1),
                term_index["automaton"].iter(
                    _encode_terms(chunk, term_index["shorten"])
                ),
            )
        )
    return doc_length, term_freqs


def _compute_corpus_stats(texts: DataFrame, index_bc: Broadcast) -> Counter:
    """Compute document frequencies, the number of ``DOCUMENTS`` with any terms, and total term ``OCCURRENCES``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter({DOCUMENTS: 0})
        for batch in batches:
            for text in batch["text"]:
                doc_length, term_freqs = _count_terms(text.as_py(), index_bc.value)
                totals.update(term_freqs.keys())
                totals.update({DOCUMENTS: min(doc_length, 1), OCCURRENCES: doc_length})
        yield pa.record_batch({"term": list(totals), "total": list(totals.values())})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "term bigint, total bigint"
    )
    return Counter(dict(partial_counts.groupBy("term").sum("total").collect()))


def _score_documents(
    texts: DataFrame, index_bc: Broadcast, corpus_stats: Counter, scorer: Bm25, top: int
) -> DataFrame:
    """Score the documents and return each partition's ``top`` hits per item."""
    doc_count = corpus_stats[DOCUMENTS]
    total_terms = corpus_stats[OCCURRENCES]
    idf = np.array(
        [
            scorer.weight(corpus_stats[term_id], doc_count)
            for term_id in range(len(index_bc.value["automaton"]))
        ]
    )

    def score_text(text: bytes, term_index: dict) -> np.ndarray:
        doc_length, term_freqs = _count_terms(text, term_index)
        scores = np.zeros(len(term_index["items"]), np.int64)
        if term_freqs:
            term_ids = np.fromiter(term_freqs, np.int64)
            freqs = np.fromiter(term_freqs.values(), np.int64)
            term_scores = idf[term_ids] * scorer.saturated(
                freqs, doc_length, doc_count, total_terms
            )
            posting_ends = term_index["starts"][term_ids + 1]
            posting_sizes = posting_ends - term_index["starts"][term_ids]
            posting_indices = np.arange(posting_sizes.sum()) + np.repeat(
                posting_ends - posting_sizes.cumsum(), posting_sizes
            )
            np.add.at(
                scores,
                term_index["holders"][posting_indices],
                np.repeat(term_scores, posting_sizes),
            )
        return scores

    def select_top_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index_bc.value["items"]
        heaps = [[] for _ in items]
        min_scores = np.ones(len(items), np.int64)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                scores, tiebreaker = score_text(text.as_py(), index_bc.value), -(
                    NULL_ID if doc_id is None else doc_id
                )
                for item_index in np.flatnonzero(scores >= min_scores).tolist():
                    heapq.heappush(
                        heap := heaps[item_index], (int(scores[item_index]), tiebreaker)
                    )
                    if len(heap) > top:
                        min_scores[item_index] = heapq.heappop(heap)[0]
        hits = [
            (item, None if -tiebreaker == NULL_ID else -tiebreaker, score)
            for item, heap in zip(items, heaps)
            for score, tiebreaker in heap
        ]
        fields = dict.fromkeys(("item", "doc_id", "score"), pa.int64())
        yield pa.RecordBatch.from_struct_array(pa.array(hits, pa.struct(fields)))

    return texts.mapInArrow(select_top_hits, HITS_SCHEMA)


def _merge_top_hits(hits: DataFrame, top: int) -> DataFrame:
    """Merge partition hits into each item's global ``top``, salting first so no task receives all of an item's hits."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    salted = hits.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_SALT_BUCKETS))
    )
    top_per_salt = top_per_group(salted, ["item", "lane"], order, top, "rank").drop(
        "lane", "rank"
    )
    return top_per_group(top_per_salt, ["item"], order, top, "rank")
