import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from partnerledger.llm import sharding
from partnerledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    table,
    with_extra_columns,
)

KEYED_SCHEMA = "doc_id bigint, key bigint, size bigint"


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the smallest possible maximum shard size by trying every final split point for each prefix."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(
                    best[: end + 1], prefix_sums[end] - prefix_sums[: end + 1]
                ).min()
                for end in range(len(prefix_sums))
            ]
        )
    return best[-1]


def spread_keys(chance):
    return [
        (chance.randint(-(2**63), 2**63 - 1), chance.choice([1, 50, 50, 4000]))
        for _ in range(3000)
    ]


def dense_keys(chance):
    return [(key, chance.randint(1, 100)) for key in range(-700, 1400)] + [
        (2**63 - 1, 1),
        (-(2**63), 1),
    ]


def hot_key(chance):
    return [(chance.randint(0, 10**9), 10) for _ in range(2000)] + [
        (123_456_789, 10)
    ] * 1000


def few_keys(chance):
    return [(5, 1), (6, 1000), (7, 1), (7, 1)]


@pytest.mark.parametrize(
    ("make", "shards"),
    [
        (spread_keys, 16),
        (spread_keys, 1),
        (dense_keys, 37),
        (hot_key, 16),
        (few_keys, 16),
    ],
)
def test_minimizes_max_shard_size(spark, many_slices, make, shards):
    rows = [(doc_id, *row) for doc_id, row in enumerate(make(random.Random(13)))]
    sharded_rows = assign_shards(
        table(spark, rows, KEYED_SCHEMA), shards, F.col("key"), F.col("size")
    ).collect()
    sharded_rows.sort(key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in sharded_rows] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        group_sizes[row.key] += row["size"]
        shard_sizes[row.shard] += row["size"]
        slots_by_shard[row.shard].append(row.slot)
    assert len({(row.key, row.shard) for row in sharded_rows}) == len(group_sizes)
    assert list(slots_by_shard) == list(range(min(shards, len(group_sizes))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), shards
    )


def test_assigns_million_groups_to_1024_shards_with_bounded_aggregation_passes(
    spark, monkeypatch
):
    original_summed, passes = sharding._summed, []
    monkeypatch.setattr(
        sharding,
        "_summed",
        lambda *args: passes.append(original_summed(*args)) or passes[-1],
    )
    df = spark.range(1_000_000).selectExpr(
        "id AS doc_id", "xxhash64(id) AS key", "pmod(hash(id), 5000) + 1 AS size"
    )
    shard_sizes = (
        assign_shards(df, 1024, F.col("key"), F.col("size"))
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert (
        len(shard_sizes) == 1024
        and len(passes) <= 5
        and sum(map(len, passes)) < 300 * 1024
    )

    prefix_sums = np.append(0, df.toArrow().sort_by("key")["size"].to_numpy().cumsum())
    assigned_size = 0
    reduced_capacity = max(size for _, size in shard_sizes) - 1
    for _ in range(1024):
        assigned_size = prefix_sums[
            np.searchsorted(prefix_sums, assigned_size + reduced_capacity, "right") - 1
        ]
    assert assigned_size < prefix_sums[-1]


def test_colocates_duplicate_texts_and_writes_all_rows_in_order(
    spark, tmp_path, many_slices
):
    rng = random.Random(14)
    texts = [generate_text(rng, 30) for _ in range(60)]
    rows = [
        (doc_id, rng.choice(texts), "web") for doc_id in range(200)
    ] + make_edge_case_rows()
    docs = with_extra_columns(
        documents(spark, rows), "key", "size", "row", "slot", "_slice", "_row"
    )
    sharded = assign_shards(docs, 4)
    assert sharded.columns == [*docs.columns, "shard"]
    write_shards(sharded, str(tmp_path / "shards"))

    actual, assignments_by_text = [], defaultdict(set)
    for shard in range(4):
        part_files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("part-*"))
        written_rows = [
            row
            for part_file in part_files
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert written_rows and [row["slot"] for row in written_rows] == list(
            range(len(written_rows))
        )
        for row in written_rows:
            actual.append((row["doc_id"], row["text"], row["source"]))
            assignments_by_text[row["text"] or ""].add((shard, row["key"], row["_row"]))
    assert to_sorted_tuples(actual) == to_sorted_tuples(rows)
    assert all(
        len(assignments) == 1 and min(assignments)[1:] == ("key", "_row")
        for assignments in assignments_by_text.values()
    )


def test_handles_null_keys_null_sizes_and_empty_tables(spark):
    df = table(spark, [(1, None, None), (2, 0, -5), (None, 9, 2)], KEYED_SCHEMA)
    sharded = assign_shards(df, 2, F.col("key"), F.col("size")).select(
        "doc_id", "shard", "slot"
    )
    assert to_sorted_tuples(sharded.collect()) == [(1, 0, 0), (2, 0, 1), (None, 1, 0)]
    assert assign_shards(documents(spark, []), 16).isEmpty()
