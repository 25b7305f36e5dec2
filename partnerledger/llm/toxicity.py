"""A linear toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Spark computes each n-gram's document frequency
per class over all labelled documents. Each discriminative n-gram becomes a binary feature scaled by its
log-count ratio, and logistic regression fits the feature weights. N-grams are hashed into a fixed-size
space, which bounds the size of the counts and the model regardless of corpus size. Scoring reads each
text once, in full, and needs no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.text_joins import join_texts
from partnerledger.llm.texts import apply_text_udf, text_bytes
from partnerledger.llm.word_arrays import group_by_bucket, chunk_at_spaces

NGRAM_LENGTHS = (4, 6, 8)
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
HASH_BITS = 22
FIT_BLOCK_ROWS = 256

# Number of low bits dropped from a hash to get its prefilter index and its shuffle bucket, respectively.
SIEVE_SHIFT, BUCKET_SHIFT = 3, 15

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes in ascending order, with the log-odds weight each adds when present."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty texts are scored by the bias alone."""
        find_features = self.finder()
        weights = self.weights
        bias = self.bias
        return apply_text_udf(
            lambda data: float(_sigmoid(weights[find_features(data)].sum() + bias)),
            "double",
            text,
        )

    def finder(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that maps a text to its feature indexes. A prefilter avoids most binary searches."""
        vocabulary = self.ngrams
        prefilter = np.zeros(1 << HASH_BITS - SIEVE_SHIFT, bool)
        prefilter[vocabulary >> SIEVE_SHIFT] = True

        def find_features(text: bytes) -> np.ndarray:
            candidates = vocabulary[:0]
            for hashes in ngram_hashes(text):
                candidates = _distinct(
                    np.append(candidates, hashes[prefilter[hashes >> SIEVE_SHIFT]])
                )
            positions = np.searchsorted(vocabulary, candidates, "right") - 1
            return positions[vocabulary[positions] == candidates].astype(np.int32)

        return find_features


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    min_chi_square: float = 15.0,
    fit_rows: int = 20_000,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 1 or 0 in ``labels``.

    N-grams with a chi-square statistic of at least ``min_chi_square`` are selected as features. Their
    weights are fitted on at most ``fit_rows`` labelled documents, sampled by hash, with the L2 ``penalty``.

    Null labels are ignored, and the maximum is used if an id has several. Duplicate documents are counted
    each time. If there are no toxic examples, no text is predicted toxic.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = join_texts(docs.select("doc_id", "text"), doc_labels, "doc_id")
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()

    ngrams, toxic_counts, clean_counts = _select_ngram_features(
        examples, n_toxic, n_clean, min_chi_square
    )
    prior = n_toxic / max(n_toxic + n_clean, 1)
    ratios = np.log((toxic_counts + prior) / n_toxic) - np.log(
        (clean_counts + 1 - prior) / n_clean
    )
    nb_model = ToxicityModel(ngrams.astype(np.uint32), ratios, 0.0)

    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    sample = examples.filter(sample_key * (n_toxic + n_clean) <= 1.1 * fit_rows)
    train = sample.select(
        sample_key.alias("lot"),
        "toxic",
        apply_text_udf(nb_model.finder(), "array<int>").alias("features"),
    )
    weights, bias = _fit_logistic_regression(
        train.orderBy(*train.columns).limit(fit_rows).toArrow(), ratios, penalty
    )
    return replace(nb_model, weights=weights * ratios, bias=bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the toxicity ``score`` of each ``text``, and ``predicted``: 1 if the score reaches ``threshold``, else 0.

    Texts are never truncated, and null or empty ones are scored by the bias alone. Duplicate rows are preserved
    and empty input gives empty output. Existing ``score`` and ``predicted`` columns are overwritten, and only
    ``text`` is read.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that are not predicted toxic, unchanged."""
    return docs.filter(model.score("text") < threshold)


def ngram_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield hashes of the code point n-grams in each lowercased word, padded with a space on both sides.

    Long texts yield one array per chunk.
    """
    for chunk in chunk_at_spaces(text.translate(SEPARATORS_AS_SPACES)):
        code_points = np.frombuffer(
            f" {chunk.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
        )
        in_word = code_points != ord(" ")
        hashes = code_points * HASH_MULTIPLIER
        is_valid = np.ones(len(code_points), bool)
        hash_arrays = []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
            ) * HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                hash_arrays.append(hashes[is_valid[:-1]])
            is_valid = is_valid[:-1] & in_word[length - 1 :]
        yield np.concatenate(hash_arrays) >> 32 - HASH_BITS


def _select_ngram_features(
    examples: DataFrame, n_toxic: int, n_clean: int, min_chi_square: float
) -> list[np.ndarray]:
    """Return the sorted n-grams that pass the chi-square test, with their toxic and clean document frequencies."""
    texts = examples.select(F.col("toxic").cast("int"), text_bytes().alias("text"))
    partials = texts.mapInArrow(
        _count_ngrams,
        "bucket bigint, ngram array<int>, toxic array<int>, clean array<int>",
    )
    counts = partials.groupBy("bucket").applyInArrow(
        _merge_counts, "ngram int, toxic bigint, clean bigint"
    )
    freq = F.col("toxic") + F.col("clean")
    contrast = F.col("toxic") * float(n_clean) - F.col("clean") * float(n_toxic)
    chi2 = F.try_divide(
        contrast**2 * (n_toxic + n_clean),
        freq * float(n_toxic * n_clean) * (n_toxic + n_clean - freq),
    )
    return [
        column.to_numpy()
        for column in counts.filter(chi2 >= min_chi_square).toArrow().sort_by("ngram")
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents by n-gram and class.

    The last document seen for each n-gram is tracked to avoid counting a document twice.
    """
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    last_doc = np.zeros(1 << HASH_BITS, np.int32)
    texts = (
        row
        for batch in batches
        for row in zip(batch["toxic"].to_pylist(), batch["text"])
    )
    for doc_number, (label, text) in enumerate(texts, start=1):
        for hashes in ngram_hashes(text.as_py()):
            counts[label][hashes[last_doc[hashes] != doc_number]] += 1
            last_doc[hashes] = doc_number
    seen = np.flatnonzero(last_doc).astype(np.int32)
    yield pa.record_batch(
        group_by_bucket(
            seen >> BUCKET_SHIFT,
            ngram=seen,
            toxic=counts[1, seen],
            clean=counts[0, seen],
        )
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts from all partitions for one bucket."""
    totals = {
        name: np.zeros(1 << BUCKET_SHIFT, np.int64) for name in ("toxic", "clean")
    }
    for batch in batches:
        offset = batch["bucket"][0].as_py() << BUCKET_SHIFT
        for name, total in totals.items():
            np.add.at(
                total,
                batch["ngram"].flatten().to_numpy() - offset,
                batch[name].flatten().to_numpy().astype(int),
            )
    yield pa.record_batch(
        {
            "ngram": np.arange(offset, offset + (1 << BUCKET_SHIFT), dtype=np.int32),
            **totals,
        }
    )


def _fit_logistic_regression(
    sample: pa.Table, ratios: np.ndarray, penalty: float, steps: int = 12
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on the sparse, scaled features using Newton-CG, and return the weights and bias.

    One empty, clean example is added so that a lack of evidence is never classified as toxic. The sample is
    processed in blocks without copying. The bias is fitted as the last weight.
    """
    feature_lists = [batch["features"] for batch in sample.to_batches(FIT_BLOCK_ROWS)]
    blocks = [
        (features.flatten().to_numpy(), features.value_lengths().to_numpy())
        for features in feature_lists
    ]
    labels = np.append(sample["toxic"].to_numpy(), 0)
    penalties = np.append(np.full(len(ratios), penalty), 0.1)

    def matvec(vector: np.ndarray) -> np.ndarray:
        scaled = vector[:-1] * ratios
        sums = (
            np.add.reduceat(
                np.append(scaled.take(features), 0), lengths.cumsum() - lengths
            )
            * (lengths > 0)
            for features, lengths in blocks
        )
        return np.concatenate([*sums, [0]]) + vector[-1]

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        sums, remaining = np.zeros(len(ratios)), vector
        for features, lengths in blocks:
            block_values, remaining = np.split(remaining, [len(lengths)])
            np.add.at(sums, features, block_values.repeat(lengths))
        return np.append(sums * ratios, vector.sum())

    weights = np.zeros(len(penalties))
    for _ in range(steps):
        probs = _sigmoid(matvec(weights))
        direction = residual = rmatvec(labels - probs) - penalties * weights
        tolerance = max(residual @ residual * 1e-3, 1e-12)
        while (squared_norm := residual @ residual) > tolerance:
            hessian_product = (
                rmatvec(probs * (1 - probs) * matvec(direction)) + penalties * direction
            )
            step_size = squared_norm / (direction @ hessian_product)
            weights = weights + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / squared_norm * direction
    return weights[:-1], float(weights[-1])


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.append(ordered[:-1][ordered[:-1] != ordered[1:]], ordered[-1:])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
