import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from partnerledger.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
    table,
    with_extra_columns,
)

SKETCHES = BottomKSketcher()


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text and text.lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def estimate_similarities(spark, pairs) -> list[tuple]:
    df = table(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id int, one string, other string",
    )
    df = SKETCHES.fingerprint(SKETCHES.fingerprint(df, "one", "a"), "other", "b")
    metrics = (
        SKETCHES.resemblance("a", "b"),
        SKETCHES.containment("a", "b"),
        SKETCHES.distinct_shingles("a"),
    )
    return [row[1:] for row in sorted(df.select("id", *metrics).collect())]


def compute_exact_similarities(pairs) -> list[tuple]:
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    return [
        (
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
            len(a),
        )
        for a, b in shingle_sets
    ]


def test_short_texts_are_compared_exactly(spark):
    rng = random.Random(5)
    text = generate_text(rng, 60)
    pairs = [
        (text, text.upper()),
        (text[:150], text),
        (text, generate_text(rng, 60)),
        ("a b", "a  B"),
        ("a b", "a b c"),
    ]
    pairs += [("x y z " * 500, "x y z x y"), (None, ""), ("", text), (text, None)]
    assert estimate_similarities(spark, pairs) == compute_exact_similarities(pairs)


def test_long_text_estimates_are_accurate_and_unbiased(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 3000) for _ in range(40)]
    pairs = [
        (text, text[: 450 * i] + generate_text(rng, 1500))
        for i, text in enumerate(texts)
    ]
    errors = [
        (estimated[0] - exact[0], estimated[1] - exact[1], estimated[2] / exact[2] - 1)
        for estimated, exact in zip(
            estimate_similarities(spark, pairs), compute_exact_similarities(pairs)
        )
    ]
    for metric_errors, tolerance in zip(zip(*errors), (0.15, 0.15, 0.3)):
        assert (
            max(map(abs, metric_errors)) < tolerance
            and abs(mean(metric_errors)) < tolerance / 6
        )


def test_merged_part_sketches_match_full_document_sketch(spark, many_slices):
    words = split_words(generate_text(random.Random(7), 5004))
    parts = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 5000, 100)
    ]
    parts += [
        (1, " ".join(words)),
        (2, None),
        (3, " ".join(words[:2504])),
        (4, " ".join(words[2500:])),
    ]
    merged = dict(
        SKETCHES.merge_parts(
            SKETCHES.fingerprint(documents(spark, parts)), ["doc_id"]
        ).collect()
    )
    assert merged[None] == merged[1] and len(merged[1]) == 128 and merged[2] == []
    halves_df = table(
        spark,
        [(merged[3], merged[4], None)],
        "a array<bigint>, b array<bigint>, c array<bigint>",
    )
    assert halves_df.select(SKETCHES.merge("a", "b", "c")).first()[0] == merged[1]


def test_edge_case_sketches_round_trip_through_hex(spark):
    docs_df = with_extra_columns(
        documents(spark, make_edge_case_rows()), "sketch", "hash"
    )
    rows = (
        SKETCHES.fingerprint(docs_df)
        .select("text", "hash", "sketch", from_hex(to_hex("sketch")))
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows())
    for text, extra_value, sketch, decoded in rows:
        assert sketch == decoded == sorted(set(sketch)) and extra_value == "hash"
        assert len(sketch) == min(len(shingles(text)), 128)
    assert SKETCHES.fingerprint(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        BottomKSketcher(k=1)


def test_sketches_million_word_document_without_truncation(spark):
    docs_df = SKETCHES.fingerprint(
        documents(spark, [(1, " ".join(map(str, range(1_000_000))))])
    )
    assert docs_df.select(SKETCHES.distinct_shingles("sketch")).first()[
        0
    ] == pytest.approx(1_000_000, rel=0.3)


def test_sketch_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        SKETCHES.fingerprint(
            spark.range(3).select(F.col("id").cast("string").alias("text"))
        )
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
