import pytest
from pyspark.sql import functions as F

from partnerledger.llm import text_joins
from partnerledger.llm.text_joins import JOIN_TYPES, join_texts, split_by_bloom_filter
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    get_executed_plan,
    table,
    with_extra_columns,
)

JOIN_STRATEGY_LIMITS = {
    "broadcast": {},
    "filter": {"MAX_BROADCAST_ENTRIES": 0},
    "crowded filter": {"MAX_BROADCAST_ENTRIES": 0, "FILTER_WORDS": 4},
    "no filter": {"MAX_BROADCAST_ENTRIES": 0, "MAX_FILTER_KEYS": 0},
}


@pytest.mark.parametrize(
    "limits", JOIN_STRATEGY_LIMITS.values(), ids=JOIN_STRATEGY_LIMITS
)
def test_every_join_strategy_matches_plain_join(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(text_joins, name, limit)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(300)] + make_edge_case_rows()
    docs = with_extra_columns(documents(spark, rows), "word", "HELD", "found", "a.b")
    lookup_rows = [(doc_id, -doc_id) for doc_id in (*range(0, 400, 3), 9007)] + [
        (None, 1)
    ]
    lookup_df = table(spark, lookup_rows, "doc_id int, mark int")
    for how in JOIN_TYPES:
        actual = join_texts(docs, lookup_df, "doc_id", how)
        expected = docs.join(lookup_df, "doc_id", how)
        assert actual.dtypes == expected.dtypes
        assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(
            expected.collect()
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(text_joins, "FILTER_WORDS", 1024)
    candidates, unmatched = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 20), "id"
    )
    assert unmatched.filter("id % 20 = 0").isEmpty()
    assert (
        5000 <= candidates.count() == 100_000 - unmatched.count() < 5000 + 0.02 * 95_000
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_texts_are_filtered_before_shuffle(spark, monkeypatch, configure, how):
    monkeypatch.setattr(text_joins, "MAX_BROADCAST_ENTRIES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(join_texts(spark.range(9), spark.range(3), "id", how))
    assert plan.count("SortMergeJoin") == 1
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_bloom_filter_split_handles_empty_inputs(spark):
    candidates, unmatched = split_by_bloom_filter(spark.range(5), spark.range(0), "id")
    assert (candidates.count(), unmatched.count()) == (0, 5)
    assert all(
        df.isEmpty()
        for df in split_by_bloom_filter(spark.range(0), spark.range(5), "id")
    )


def test_broadcast_limit_applies_to_lookup_entry_count(spark, monkeypatch, configure):
    monkeypatch.setattr(text_joins, "MAX_BROADCAST_ENTRIES", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(3).withColumn("runs", F.array_repeat("id", 4))
    assert "SortMergeJoin" not in get_executed_plan(
        join_texts(spark.range(9), lookup_df, "id")
    )
    assert "SortMergeJoin" in get_executed_plan(
        join_texts(spark.range(9), lookup_df, "id", entries=F.size("runs"))
    )
