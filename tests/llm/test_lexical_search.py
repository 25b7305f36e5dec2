"""Tests for BM25 ranking against a reference implementation that scores every item-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from partnerledger.llm.lexical_search import TERM_PATTERN, Bm25, rank_documents
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    table,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def reference_bm25(
    rows: list[tuple], items: list[tuple], top: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    docs = [(row[0], counts) for row in rows if (counts := Counter(terms(row[1])))]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    terms_by_item, ranked = defaultdict(set), []
    for item_id, text in items:
        terms_by_item[item_id] |= set(terms(text))

    def score(counts: Counter, query_terms: set[str]) -> int:
        length_norm = 100 - b + b * counts.total() * len(docs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term]
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms
        )

    for item_id, query_terms in terms_by_item.items():
        scored = [
            (doc_id, doc_score)
            for doc_id, counts in docs
            if (doc_score := score(counts, query_terms & counts.keys()))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        ranked += [
            (item_id, rank, *hit) for rank, hit in enumerate(scored[:top], start=1)
        ]
    return to_sorted_tuples(ranked)


@pytest.mark.parametrize(
    ("top", "k1", "b", "block_bytes"), [(50, 20, 50, 2**20), (3, 12, 75, 400)]
)
def test_ranks_and_scores_match_reference_bm25(spark, top, k1, b, block_bytes):
    rng = random.Random(top)
    duplicate_text = generate_text(rng, 40)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(1, 200)) if doc_id % 3 else duplicate_text,
        )
        for doc_id in range(200, 0, -1)
    ]
    rows += [*make_edge_case_rows(), (None, duplicate_text), (300, "ba ce, " * 200_000)]
    items = [(item_id, generate_text(rng, 20)) for item_id in range(6)]
    items += [
        (6, duplicate_text),
        (6, "one"),
        (7, None),
        (8, "?!"),
        (9, "nowhere"),
        (None, make_edge_case_rows()[4][1]),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "item", "score", "rank"
    ).repartition(4)
    items_df = with_extra_columns(
        table(spark, items, ITEMS_SCHEMA), "term", "doc_id", "block"
    )
    result = rank_documents(docs, items_df, top, Bm25(k1, b), block_bytes)
    assert to_sorted_tuples(result.collect()) == reference_bm25(rows, items, top, k1, b)


def test_matches_only_whole_terms_regardless_of_length(spark):
    long_term = "z" * 300_000
    rows = [
        (1, "concatenate cats"),
        (2, "CAT_cat"),
        (3, "caté"),
        (4, f"a {long_term}."),
        (5, f"{long_term}z"),
        (6, "É"),
    ]
    items = [(1, "cat"), (2, long_term), (3, "é")]
    actual = rank_documents(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert sorted((row.item_id, row.doc_id) for row in actual) == [(1, 2), (2, 4)]
    assert to_sorted_tuples(actual) == reference_bm25(rows, items, 50)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_input_returns_no_rows_with_expected_schema(spark, rows, items):
    result = rank_documents(documents(spark, rows), table(spark, items, ITEMS_SCHEMA))
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result.isEmpty()
