import random
import re

import numpy as np
import pytest
import xxhash

from partnerledger.llm.bit_slices import find_close_pairs
from partnerledger.llm.simhash import (
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    split_words,
    table,
    with_extra_columns,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force_components(fingerprints: list[int], radius: int) -> list[set[int]]:
    """Find connected components by checking the Hamming distance of every pair of fingerprints."""
    components = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in components
            if any(
                reference_hamming_distance(value, other) <= radius for other in group
            )
        ]
        components = [group for group in components if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return components


def flip_random_bits(
    rng: random.Random, base_value: int, num_flips: int, places: int = 64
) -> int:
    return (
        base_value
        ^ sum(1 << bit for bit in rng.sample(range(64 - places, 64), num_flips))
    ) - 2**63


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force(radius):
    rng = random.Random(radius)
    base_value = rng.getrandbits(64)
    values = [flip_random_bits(rng, base_value, rng.randint(0, 8)) for _ in range(331)]
    ends = [1] + [64] * 63 + [66] * 2 + [331] * 265
    pairs = [
        (i, j)
        for i in range(331)
        for j in range(i + 1, ends[i])
        if reference_hamming_distance(values[i], values[j]) <= radius
    ]
    assert (
        pairs
        and sorted(zip(*find_close_pairs(np.array(values), np.array(ends), radius)))
        == pairs
    )


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 1024), (3, 40), (1, 1024)])
def test_components_match_brute_force_for_chains_and_skewed_buckets(
    spark, many_slices, configure, radius, bucket_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(15)
    cluster_centre = rng.getrandbits(64)
    chain_tail = rng.getrandbits(64)
    values = [
        flip_random_bits(rng, cluster_centre, rng.randint(0, 7), places=40)
        for _ in range(500)
    ]
    for _ in range(120):
        values.append(flip_random_bits(rng, chain_tail, rng.choice([1, 3, 3, 3, 3, 4])))
        chain_tail = values[-1] + 2**63
    values += [rng.getrandbits(64) - 2**63 for _ in range(200)]
    fingerprints = table(
        spark, [(value,) for value in [*values, None]], "fingerprint bigint"
    )
    expected = {
        value: min(group)
        for group in brute_force_components(values, radius)
        for value in group - {min(group)}
    }
    assert sorted(
        find_hamming_components(fingerprints, radius, bucket_size).collect()
    ) == sorted(expected.items())


def test_groups_and_drops_near_duplicates_including_edge_case_rows(spark):
    rng = random.Random(16)
    originals = [generate_text(rng, 700) for _ in range(6)]
    rows = [
        (doc_id, rng.choice(originals) + " x" * rng.randint(0, 3))
        for doc_id in range(40)
    ]
    rows += [
        (50, "A b\tC d"),
        (51, "a B c\nD"),
        (52, "É b c d"),
        (53, "é b c d"),
        (None, originals[0]),
        *make_edge_case_rows(),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "fingerprint", "root", "document", "component_id"
    )
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    groups = brute_force_components([value for _, value in fingerprints], 3)
    component_ids = [
        min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups
    ]
    component_by_fingerprint = {
        value: component_id
        for group, component_id in zip(groups, component_ids)
        for value in group
    }
    expected = [
        (doc_id, f"{value:016x}", component_by_fingerprint[value])
        for doc_id, value in fingerprints
    ]
    assert any(len(group) > 1 for group in groups)
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs).collect()
    ) == to_sorted_tuples(expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(
        deduplicated.select("doc_id", "document").collect()
    ) == to_sorted_tuples((doc_id, "document") for doc_id in component_ids)


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
