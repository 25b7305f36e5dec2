"""Bottom-k sketches, which summarize a text by its k smallest shingle hashes.

The hashes form a uniform sample that is consistent across texts, so sketches can be compared or
merged without the original texts (Broder, "On the resemblance and containment of documents", 1997;
Beyer et al., 2007). Estimates are exact below k shingles and otherwise have an error of about 1/sqrt(k).
Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.llm.texts import evaluate_once, null_to_empty, words
from partnerledger.operators.ordering import top_per_group

MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches of ``k`` hashes over lowercased shingles of ``shingle_words`` words.

    A sketch is an ascending array of non-negative longs. Only sketches built with the same settings
    are comparable. A null sketch is treated as empty.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle one word"
            )

    def fingerprint(
        self,
        docs: DataFrame,
        text_col: Column | str = "text",
        sketch_col: str = "sketch",
    ) -> DataFrame:
        """Add the sketch of each full text to ``docs`` as ``sketch_col``, without a shuffle.

        A text shorter than one shingle counts as a single shingle. A text that is null or has no words
        gets an empty sketch. Duplicate rows are kept and get identical sketches, and empty input returns
        no rows. An existing ``sketch_col`` is overwritten; other columns are passed through.
        """

        def hash_shingle(word_hashes: Column, start: Column) -> Column:
            """Hash the shingle at ``start``. Uses indexing because ``slice`` would scan the whole text per shingle."""
            shingle = (
                F.get(word_hashes, start + offset)
                for offset in range(self.shingle_words)
            )
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        def build_sketch(word_hashes: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            )
            starts = F.when(F.size(word_hashes) > 0, starts).otherwise(F.array())
            return self._least(
                F.transform(starts, lambda start: hash_shingle(word_hashes, start))
            )

        return docs.withColumn(
            sketch_col,
            evaluate_once(
                F.transform(words(F.lower(text_col)), lambda word: F.xxhash64(word)),
                build_sketch,
            ),
        )

    def merge(self, *sketches: Column | str) -> Column:
        """Return the sketch of the union of the underlying shingle sets.

        Merging a text's chunks gives the sketch of the full text if they overlap by ``shingle_words - 1`` words.
        """
        return self._least(F.concat(*map(_sketch_or_empty, sketches)))

    def merge_parts(
        self, parts: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches into one per ``group_cols`` key, including null keys. The aggregate form of ``merge``.

        Each task keeps only a group's k smallest hashes before the final merge, so groups can be any size.
        """
        hashes = parts.select(
            F.struct(*group_cols).alias("whole"),
            F.explode_outer(sketch_col).alias("hash"),
        ).distinct()
        bottom_k = top_per_group(hashes, ["whole"], [F.asc_nulls_last("hash")], self.k)
        merged = bottom_k.groupBy("whole").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged.select("whole.*", F.col("hashes").alias(sketch_col))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
        return self._compare(
            left,
            right,
            lambda n_left, n_right, n_shared: F.try_divide(
                n_shared, n_left + n_right - n_shared
            ),
        )

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """Estimate the fraction of ``part``'s shingles contained in ``whole``; 1 if ``part`` is empty.

        Returns null if ``whole`` is so much longer that its sketch's hash range covers none of ``part``'s shingles.
        """
        return self._compare(
            part, whole, lambda n_part, _, n_shared: F.try_divide(n_shared, n_part)
        )

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        sketch = _sketch_or_empty(sketch)
        estimate = (self.k - 1) * float(MAX_HASH) / F.get(sketch, self.k - 1)
        return F.coalesce(estimate, F.size(sketch).cast("double"))

    def _least(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def _compare(
        self, left: Column | str, right: Column | str, metric: Callable[..., Column]
    ) -> Column:
        """Apply ``metric`` to the left, right and shared hash counts within the range both sketches fully cover."""
        left, right = _sketch_or_empty(left), _sketch_or_empty(right)

        def estimate(limit: Column) -> Column:
            counts = (
                F.size(F.filter(sketch, lambda value: value <= limit))
                for sketch in (left, right)
            )
            return metric(*counts, F.size(F.array_intersect(left, right)))

        upper_bound = F.least(
            F.get(left, self.k - 1), F.get(right, self.k - 1), F.lit(MAX_HASH)
        )
        return F.coalesce(
            evaluate_once(upper_bound, estimate), F.when(F.size(left) == 0, 1.0)
        )


def to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(
                _sketch_or_empty(sketch), lambda value: F.lpad(F.hex(value), 16, "0")
            ),
            "",
        )
    )


def from_hex(text: Column | str) -> Column:
    hex_hashes = F.regexp_extract_all(null_to_empty(text), F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def _sketch_or_empty(sketch: Column | str) -> Column:
    return F.coalesce(sketch, F.array().cast("array<bigint>"))
