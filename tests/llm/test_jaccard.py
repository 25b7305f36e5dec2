"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partnerledger.llm import jaccard, word_arrays
from partnerledger.llm.inverted_lists import InvertedIndex
from partnerledger.llm.jaccard import find_jaccard_groups
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)


def brute_force_jaccard(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = [{idx} for idx in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            if groups[i] is not groups[j]:
                for idx in (merged := groups[i] | groups[j]):
                    groups[idx] = merged
    component_ids = [
        min((rows[idx][0] for idx in group if rows[idx][0] is not None), default=None)
        for group in groups
    ]
    return to_sorted_tuples(
        zip(
            (row[0] for row in rows), map(len, shingle_sets), component_ids, link_counts
        )
    )


def apply_random_edits(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_near_duplicate_corpus(rng: random.Random) -> list[tuple]:
    """Build a near-duplicate cluster, a chain with dissimilar ends, duplicates, and unrelated texts sharing boilerplate."""
    base_text = generate_text(rng, 90)
    boilerplate = generate_text(rng, 40)
    texts = [generate_text(rng, 100)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    texts += [generate_text(rng, 50) for _ in range(30)] + [
        "a b",
        "A\tb",
        "a b c",
        "a a a a a",
        "a a a a a a",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_size"), [(5, 80, 2**19), (5, 80, 4000), (2, 45, 30_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, block_size
):
    rows = make_near_duplicate_corpus(random.Random(block_size)) + make_edge_case_rows()
    docs = with_extra_columns(
        documents(spark, rows), "member", "document", "n_shingles", "outline"
    ).repartition(5)
    assert to_sorted_tuples(
        find_jaccard_groups(docs, width, percent, block_size).collect()
    ) == brute_force_jaccard(rows, width, percent)


def test_disabling_link_counts_preserves_components(spark):
    rows = make_near_duplicate_corpus(random.Random(7)) + make_edge_case_rows()
    result = find_jaccard_groups(
        documents(spark, rows), block_size=1000, count_links=False
    )
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(
        row[:3] for row in brute_force_jaccard(rows)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(105)]
    rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:104])),
    ]
    actual = sorted(map(tuple, find_jaccard_groups(documents(spark, rows)).collect()))
    assert actual == [(1, 100, 1, 1), (2, 80, 1, 1), (3, 79, 3, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (3, None)]])
def test_handles_empty_tables_and_blank_texts(spark, rows):
    assert to_sorted_tuples(
        find_jaccard_groups(documents(spark, rows)).collect()
    ) == brute_force_jaccard(rows)


@pytest.fixture
def crowd(spark):
    """Return 300 near-duplicates that cannot be collapsed before the search, plus 600 unrelated documents."""
    rng = random.Random(3)
    base_text = generate_text(rng, 200)
    texts = (
        (
            f"{base_text} x{n // 2}" + " y" * (n % 2)
            if n < 300
            else generate_text(rng, 200)
        )
        for n in range(900)
    )
    return documents(spark, enumerate(texts))


@pytest.fixture
def tilings(monkeypatch):
    original_tiles, captured = jaccard._tiles, []
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[-1],
    )
    return captured


def test_tiles_are_bounded_and_exclude_unrelated_documents(crowd, tilings):
    actual = find_jaccard_groups(crowd, block_size=20_000).collect()
    assert {(row.component_id, row.n_links) for row in actual if row.doc_id < 300} == {
        (0, 299)
    }
    assert tilings[0].select("member").distinct().count() == 300
    assert (
        max(
            tile["count"]
            for tile in tilings[0].groupBy("home", "lane").count().collect()
        )
        < 150
    )


def test_cluster_spanning_thirty_blocks_needs_at_most_three_searches_per_member(
    crowd, tilings
):
    actual = find_jaccard_groups(crowd, block_size=4500, count_links=False).collect()
    assert all(
        row.component_id == (row.doc_id if row.doc_id >= 300 else 0) for row in actual
    )
    assert sum(tiles.filter("asks").count() for tiles in tilings) <= 3 * 300


@pytest.mark.parametrize("count_links", [True, False])
def test_equivalent_documents_are_collapsed_for_search_even_if_unlinked(
    spark, tilings, count_links
):
    def make_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}.{i}" for i in range(count))

    # Each base page has 80 shingles. Variants with 10 more meet the threshold exactly; with 11 they link only via the base page, if present.
    texts = [make_words("bridged", 84)]
    for page, suffix_length in (
        ("close", 10),
        ("close", 2),
        ("bridged", 11),
        ("apart", 11),
    ):
        texts += [
            f"{make_words(page, 84)} {make_words(f'{page}{suffix_length}-{n % 40}', suffix_length)}"
            for n in range(45)
        ]
    rows = list(zip(random.Random(8).sample(range(1000), len(texts)), texts))
    result = find_jaccard_groups(documents(spark, rows), count_links=count_links)
    expected = to_sorted_tuples(
        row[: len(result.columns)] for row in brute_force_jaccard(rows)
    )
    assert (
        to_sorted_tuples(result.collect()) == expected
        and len({row[2] for row in expected}) == 42
    )
    assert tilings[0].select("member").distinct().count() == 5


def test_task_deduplicates_postings_for_duplicate_texts_and_shared_passages(
    monkeypatch,
):
    monkeypatch.setattr(word_arrays, "BYTES_AT_ONCE", 20_000)
    rng = random.Random(4)
    duplicate_text = generate_text(rng, 300)
    passage = generate_text(rng, 300)
    texts = [
        text.encode()
        for i in range(500)
        for text in (duplicate_text, f"{passage} x{i}")
    ]
    batches = list(
        jaccard._partition_postings(
            iter([pa.record_batch({"text": texts})]), width=5, percent=80, buckets=3
        )
    )
    marks = np.concatenate([batch["marks"].flatten().to_numpy() for batch in batches])
    assert len(batches) > 50 and (marks < 0).sum() == 501
    assert len(set(marks[marks >= 0])) == (marks >= 0).sum() < 600


@settings(deadline=None, max_examples=60)
@given(st.randoms(use_true_random=False), st.integers(1, 12), st.integers(0, 400))
def test_inverted_index_search_returns_sets_meeting_min_overlap(
    rng, min_overlap, search_limit
):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    query, *sets = (
        np.unique(np_rng.zipf(1.3, np_rng.integers(1, 40)) % 300)
        for _ in range(np_rng.integers(2, 400))
    )
    overlaps = {
        idx: len(np.intersect1d(candidate, query))
        for idx, candidate in enumerate(sets[:search_limit])
    }
    actual = dict(zip(*InvertedIndex(sets).search(query, min_overlap, search_limit)))
    assert actual == {
        idx: overlap for idx, overlap in overlaps.items() if overlap >= min_overlap
    }
