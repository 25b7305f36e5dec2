import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partnerledger.llm.mixing import assign_cyclic_weights, mix_sources, materialize_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    split_words,
    table,
    with_extra_columns,
)

SIZED = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        rate = remaining_budget / (
            sum(weights[source] for source in sizes.keys() - capped) or 1
        )
        targets = {
            source: 3 * sizes[source] if source in capped else rate * weights[source]
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_histogram_cutoffs_match_full_sort_and_samples_nest_across_budgets(
    spark, many_slices
):
    rng = random.Random(8)
    sources = (
        ["hot"] * 9000
        + ["b"] * 900
        + [None] * 700
        + [""] * 300
        + ["tiny"] * 3
        + ["unweighted"] * 50
    )
    rows = [
        (doc_id, source, rng.choice([0, 1, 40, 40, 900]))
        for doc_id, source in enumerate(sources)
    ]
    weights = {"hot": 1.0, "b": 1.0, None: 2.0, "": 0.1, "tiny": 5.0, "unweighted": 0.0}
    budgets = (1.0, 0.3, 0.05, 0.0, 4.0)
    mixed = mix_sources(
        table(spark, rows, SIZED),
        table(spark, weights.items(), WEIGHTS),
        budgets,
        size=F.col("size"),
    )
    hash_ordered_rows = mixed.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    ).collect()
    sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in weights
    }
    assert len(hash_ordered_rows) == len(rows) and all(
        row.source_size == sizes[row.source] for row in hash_ordered_rows
    )

    for mix_idx, budget in enumerate(budgets):
        for source, target in reference_budget_allocation(
            sizes, weights, budget
        ).items():
            allocations = [
                (row["size"], row.mixes[mix_idx])
                for row in hash_ordered_rows
                if row.source == source and row["size"]
            ]
            full_epochs, remainder = divmod(round(target), sizes[source])
            for size, allocation in allocations:
                assert allocation.copies == full_epochs + (2 * remainder >= size)
                remainder -= size
            assert allocations[0][1].target == pytest.approx(target)
            assert (
                abs(
                    sum(size * allocation.copies for size, allocation in allocations)
                    - target
                )
                <= 451
            )
    copies = [
        [row.mixes[mix_idx].copies for mix_idx in (3, 2, 1, 0, 4)]
        for row in hash_ordered_rows
    ]
    assert all(counts == sorted(counts) and counts[-1] <= 3 for counts in copies)


def test_weights_cycle_through_sources_in_code_point_order(spark):
    sources = [
        "",
        "B",
        "a",
        "src10",
        "src2",
        "\N{REPLACEMENT CHARACTER}",
        "\N{GRINNING FACE}",
        None,
    ]
    docs = table(spark, [(source,) for source in sources[::-1] * 2], "source string")
    assert dict(assign_cyclic_weights(docs).collect()) == dict(
        zip(sources, [1, 2, 3] * 3)
    )


def test_materializes_planned_copies_with_edge_case_rows_and_extra_columns(spark):
    docs = with_extra_columns(
        documents(spark, make_edge_case_rows()),
        "key",
        "lot",
        "repeat",
        "size",
        "source_size",
        "mixes",
        "weight",
    )
    mixed = mix_sources(docs, assign_cyclic_weights(docs))
    planned_copies = Counter()
    for row in mixed.collect():
        assert row["size"] == len(split_words(row.text)) and (row.key, row.lot) == (
            "key",
            "lot",
        )
        planned_copies[row.doc_id, row.text, "repeat"] += row.mixes[0].copies
    assert (
        planned_copies[9004, "One", "repeat"] == 3
        and len(planned_copies) == len(make_edge_case_rows()) - 1
    )
    assert (
        Counter(
            map(
                tuple,
                materialize_mix(mixed).select("doc_id", "text", "repeat").collect(),
            )
        )
        == +planned_copies
    )


def test_handles_empty_tables_and_blank_texts(spark):
    for rows in ([], [(1, None), (2, " ")]):
        docs = documents(spark, rows)
        mixes = [
            tuple(row.mixes[0])
            for row in mix_sources(docs, assign_cyclic_weights(docs)).collect()
        ]
        assert mixes == [(0.0, 0)] * len(rows)
