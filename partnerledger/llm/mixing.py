"""Source mixing by target weight, without sorting the documents.

Each document gets a sample key hashed from its id. A source is repeated in full as many times as its
target allows, plus one partial pass over the documents whose sample key is below a threshold. A histogram
of size by sample key locates the bucket where the target is reached, and only that bucket is refined.
Sample keys are the same for every budget, so a smaller mix is always a subset of a larger one. Only
built-in Spark expressions are used, and a large source is reduced to its histogram before any shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerledger.llm.texts import unused_column_name, word_count
from partnerledger.operators.joins import lookup_join, semi_join
from partnerledger.operators.ordering import with_global_row_number
from partnerledger.sources.scratch import materialize

SAMPLE_KEY_BITS = 60
BUCKET_BITS = 10


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size`` and the per-budget allocations ``mixes`` to ``docs`` (``doc_id``, ``source``).

    A budget is a fraction of the total size, which defaults to the word count of ``text``. It is split
    across sources by ``weights`` (``source``, ``weight``). Each source is capped at ``max_repeats`` times
    its own size, and the excess is redistributed. ``mixes`` has one entry per budget, with the source's
    ``target`` and the document's ``copies``. Each source ends up within half a document of its target.

    Null is treated as a separate source. Sources without a positive weight get no allocation, and duplicate
    weights are summed. Null or negative sizes count as 0. Rows of a source with the same id, including null,
    share a sample key and count as one document. Documents are never split. Empty input gives empty
    output, and existing columns with the three output names are overwritten.
    """
    size = F.greatest(
        word_count("text") if size is None else size.cast("bigint"), F.lit(0)
    )
    sample_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - SAMPLE_KEY_BITS
    )
    hashed_docs = materialize(
        docs.select(
            _source_key().alias("key"), sample_key.alias("lot"), size.alias("size")
        )
    )
    histogram = materialize(_build_histogram(hashed_docs, SAMPLE_KEY_BITS))
    targets = _compute_targets(histogram, weights, budgets, max_repeats)
    mix_spec = F.struct(
        "mix", "target", "passes", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )
    join_key = unused_column_name(docs, "key")
    sampling_plan = materialize(
        targets.join(
            _find_sampling_thresholds(hashed_docs, histogram, targets),
            ["key", "mix"],
            "left",
        )
        .groupBy(F.col("key").alias(join_key), "source_size")
        .agg(F.sort_array(F.collect_list(mix_spec)).alias("mixes"))
    )

    def allocate_copies(mix: Column) -> Column:
        return F.struct(
            mix.target.alias("target"),
            (mix.passes + (sample_key < mix.threshold).cast("int")).alias("copies"),
        )

    keyed_docs = docs.withColumns({join_key: _source_key(), "size": size}).drop(
        "source_size", "mixes"
    )
    return (
        lookup_join(keyed_docs, sampling_plan, join_key)
        .withColumn("mixes", F.transform("mixes", allocate_copies))
        .drop(join_key)
    )


def materialize_mix(mixed_docs: DataFrame, mix_index: int = 0) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy for the budget at ``mix_index``."""
    repeat_col = unused_column_name(mixed_docs, "repeat")
    repeats = F.array_repeat(F.lit(0), F.col("mixes")[mix_index]["copies"])
    return mixed_docs.withColumn(repeat_col, F.explode(repeats)).drop(
        repeat_col, "mixes"
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, in code point order with nulls last."""
    ranked_sources = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    ).rows
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _build_histogram(hashed_docs: DataFrame, suffix_bits: int) -> DataFrame:
    """Sum sizes by source and ``bucket`` within each ``parent``, the sample key without its low ``suffix_bits`` bits."""
    parent = F.shiftright("lot", suffix_bits)
    bucket = F.shiftright("lot", suffix_bits - BUCKET_BITS)
    buckets = hashed_docs.groupBy(
        "key", parent.alias("parent"), bucket.alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("lot").alias("lowest"),
        F.max("lot").alias("highest"),
    )
    cumulative_window = Window.partitionBy("key", "parent").orderBy("bucket")
    return buckets.withColumn(
        "before", F.sum("size").over(cumulative_window) - F.col("size")
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the ``target`` size per source and ``mix``, split into full ``passes`` and a remainder, ``wanted``."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key().alias("key"))
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = histogram.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(source_weights, "key", "left").withColumns(
            {
                "weight": F.coalesce(F.col("weight").cast("double"), F.lit(0.0)),
                "cap": sizes.source_size * max_repeats,
            }
        )
    )
    rates = F.posexplode(F.lit(_compute_allocation_rates(sources, budgets))).alias(
        "mix", "rate"
    )
    quota = "CAST(round(target) AS bigint)"
    pass_size = "greatest(source_size, 1)"
    return (
        sources.select("*", rates)
        .selectExpr("key", "mix", "source_size", "least(rate * weight, cap) AS target")
        .selectExpr(
            "*",
            f"CAST({quota} div {pass_size} AS int) AS passes",
            f"{quota} % {pass_size} AS wanted",
        )
    )


def _compute_allocation_rates(
    sources: DataFrame, budgets: Sequence[float]
) -> list[float]:
    """Compute each budget's size per unit of weight, iterating until the capped sources' excess is redistributed."""
    rates = [0.0] * len(budgets)
    while True:
        rate_exprs = []
        for budget, rate in zip(budgets, rates):
            is_capped = F.col("weight") * rate > F.col("cap")
            remaining_budget = F.sum("source_size") * float(budget) - F.sum(
                F.when(is_capped, F.col("cap")).otherwise(0)
            )
            rate_exprs.append(
                F.try_divide(
                    remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
                )
            )
        new_rates = [
            max(new or 0.0, old)
            for new, old in zip(sources.agg(*rate_exprs).first(), rates)
        ]
        if new_rates == rates:
            return rates
        rates = new_rates


def _find_sampling_thresholds(
    hashed_docs: DataFrame, histogram: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the sample key threshold that brings the sampled size closest to each target's remainder.

    A target is resolved once its boundary bucket contains a single sample key. Each iteration reads about
    a thousandth as many rows as the previous one.
    """
    pending = targets.filter("wanted > 0").selectExpr(
        "key", "mix", "wanted", "0L AS parent"
    )
    resolved, suffix_bits = [], SAMPLE_KEY_BITS
    while True:
        boundaries = materialize(
            histogram.join(pending, ["key", "parent"])
            .withColumn("wanted", F.col("wanted") - F.col("before"))
            .filter("wanted >= 0 AND wanted < size")
        )
        threshold = F.col("lowest") + (2 * F.col("wanted") >= F.col("size")).cast("int")
        resolved.append(
            boundaries.filter("lowest = highest").select(
                "key", "mix", threshold.alias("threshold")
            )
        )
        pending = boundaries.filter("lowest < highest").selectExpr(
            "key", "mix", "wanted", "bucket AS parent"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, resolved)
        suffix_bits -= BUCKET_BITS
        with_parent = hashed_docs.withColumn("parent", F.shiftright("lot", suffix_bits))
        hashed_docs = materialize(
            semi_join(with_parent, pending.select("key", "parent").distinct())
        )
        histogram = _build_histogram(hashed_docs, suffix_bits)
