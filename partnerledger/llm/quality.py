"""Document quality filtering with rule statistics and an isolation forest.

Two fixed rules reject texts that are too short or too repetitive. The rest need no hand-maintained
thresholds: a forest trained on good documents isolates outliers in few splits, and the cutoff is
calibrated on the labelled rows. Texts are read once and never shuffled.
"""

import string
from collections import deque

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.isolation_forest import IsolationForest
from partnerledger.llm.texts import apply_text_udf
from partnerledger.llm.word_arrays import chunk_at_spaces, word_ngram_hashes
from partnerledger.operators.joins import lookup_join
from partnerledger.sources.scratch import materialize

WINDOW_WORDS = 8
SHORT_WORD_BYTES = 3
SCORE_STEPS = 1000
BASE_RULES = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Characters to count, keyed by statistic name.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
    "n_doubled_words",
    *CHARACTER_CLASSES,
)

# Model features as (numerator, denominator). All are ratios, so length alone never makes a text an outlier.
FEATURES = (
    ("word_chars", "n_words"),
    ("n_short_words", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_punctuation", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
)
FEATURE_TOLERANCE = 0.1


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_false_reject_rate: float = 0.01,
    sample_size: int = 20_000,
    num_trees: int = 200,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the ``rule_statistics``, ``base_failed``, ``anomaly`` and ``kept`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The forest is trained on at most
    ``sample_size`` good documents, sampled by hash. The ``anomaly`` threshold minimizes errors over all
    labelled rows while rejecting at most a fraction ``max_false_reject_rate`` of the good ones.

    Texts that fail the base rules, including null and empty ones, are rejected with a null ``anomaly``.
    Duplicate rows are preserved. Null labels are ignored, and the lowest label per id is used. Unless
    both classes are present among the documents, only the base rules apply. Texts are never truncated,
    other columns are ignored, and empty input gives empty output.
    """
    raw_statistics = docs.select(
        "doc_id", rule_statistics("text").alias("statistics")
    ).select("doc_id", "statistics.*")
    statistics = materialize(
        raw_statistics.withColumn("base_failed", F.expr(BASE_RULES))
    )
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled = materialize(
        lookup_join(statistics.filter("NOT base_failed"), doc_labels, "doc_id")
    )

    sample = _sample_features(labelled.filter("quality = 1"), sample_size, seed)
    forest = IsolationForest.grow(
        sample, num_trees, rows_per_tree, FEATURE_TOLERANCE, seed
    )
    threshold = _calibrate_threshold(
        labelled.withColumn("anomaly", _anomaly_score(forest)), max_false_reject_rate
    )
    scored = statistics.withColumn(
        "anomaly", F.when(~F.col("base_failed"), _anomaly_score(forest))
    )
    return scored.withColumn(
        "kept", F.coalesce(F.col("anomaly") <= threshold, F.lit(False))
    )


def rule_statistics(text: Column | str = "text") -> Column:
    """Compute the ``STATISTICS`` of the full text as a struct. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words. Only non-blank lines are counted, and a line is a duplicate
    if it equals an earlier one. A doubled word equals the preceding word. ``n_repeat_words`` counts the words
    covered by any repeated 8-gram, including its first occurrence.
    """
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS), text
    )


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    """Compute one text's statistics, tokenizing chunk by chunk and keeping only 64-bit word hashes."""
    hashes, short_word_count = [], 0
    for words in map(bytes.split, chunk_at_spaces(text)):
        hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )
        short_word_count += sum(len(word) <= SHORT_WORD_BYTES for word in words)
    hashes = np.concatenate(hashes)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(hashes),
        len(text.translate(None, string.whitespace.encode()).decode(errors="replace")),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeat_words(hashes),
        short_word_count,
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        *(
            len(text) - len(text.translate(None, characters))
            for characters in CHARACTER_CLASSES.values()
        ),
    )


def _count_repeat_words(hashes: np.ndarray) -> int:
    (ngrams,) = deque(word_ngram_hashes(hashes, WINDOW_WORDS), maxlen=1)
    sorted_ngrams = np.sort(ngrams)
    if not len(
        duplicates := sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    ):
        return 0
    starts = np.flatnonzero(
        duplicates[np.searchsorted(duplicates, ngrams, "right") - 1] == ngrams
    )
    return WINDOW_WORDS + int(np.minimum(np.diff(starts), WINDOW_WORDS).sum())


def _feature_columns() -> list[Column]:
    return [
        (F.col(numerator) / F.greatest(denominator, F.lit(1))).alias(numerator)
        for numerator, denominator in FEATURES
    ]


def _sample_features(statistics: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Collect features for the ``sample_size`` documents with the lowest hashes, prefiltering to keep the sort small."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**53)) / 2**53
    candidates = statistics.filter(sample_key * statistics.count() <= 2 * sample_size)
    sample = (
        candidates.orderBy(sample_key, *STATISTICS)
        .limit(sample_size)
        .select(*_feature_columns())
    )
    return np.array(sample.collect(), float).reshape(-1, len(FEATURES))


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def score_batch(*features: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(np.column_stack([feature.to_numpy() for feature in features]))
        )

    return score_batch(*_feature_columns())


def _calibrate_threshold(scored: DataFrame, max_false_reject_rate: float) -> float:
    """Choose the maximum accepted anomaly score from a histogram of all labelled rows, taking the median on ties."""
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for quality, bucket, count in (
        scored.groupBy("quality", F.ceil(F.col("anomaly") * SCORE_STEPS))
        .count()
        .collect()
    ):
        histogram[int(quality), bucket] = count
    false_accepts, true_accepts = histogram.cumsum(axis=1)
    if not (false_accepts[-1] and true_accepts[-1]):
        return 1.0
    false_rejects = true_accepts[-1] - true_accepts
    errors = np.where(
        false_rejects <= max_false_reject_rate * true_accepts[-1],
        false_rejects + false_accepts,
        np.inf,
    )
    best_buckets = np.flatnonzero(errors == errors.min())
    return float(best_buckets[len(best_buckets) // 2] / SCORE_STEPS)
