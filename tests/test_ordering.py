"""Compare the sliced window operators with plain Python on skewed data, where one group holds half the rows."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from partnerledger.operators import ordering
from partnerledger.sources.scratch import materialize
from tests.support import values

pytestmark = pytest.mark.usefixtures("many_slices")

rng = random.Random(1)
ROWS = [
    (
        row_id,
        rng.choice([5, rng.randint(0, 20)]),
        rng.choice([None, 1, 1, 2]),
        rng.choice([-3, 0, 0, 0, 0]),
    )
    for row_id in range(600)
]


def sort_key(row):
    return row[2] is not None, -(row[2] or 0), row[0]


SORTED_ROWS_BY_GROUP = {
    group: sorted((row for row in ROWS if row[1] == group), key=sort_key)
    for group in sorted({row[1] for row in ROWS})
}


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.createDataFrame(ROWS, "id int, team int, rank int, amount int")
    )


@pytest.fixture
def order(spark):
    return [F.desc_nulls_first("rank"), "id"]


def test_global_row_number_is_consecutive_across_slices(rows, order):
    numbered_df, total = ordering.with_global_row_number(rows, order, "n")
    assert total == len(ROWS)
    assert values(numbered_df, "n", "id") == [
        (n, row[0]) for n, row in enumerate(sorted(ROWS, key=sort_key), start=1)
    ]


def test_global_row_number_handles_empty_input(rows, order):
    numbered_df, total = ordering.with_global_row_number(
        rows.filter("id < 0"), order, "n"
    )
    assert (values(numbered_df, "n"), total) == ([], 0)


def test_group_row_number_restarts_in_each_group(rows, order):
    expected = sorted(
        (row[0], n, len(group))
        for group in SORTED_ROWS_BY_GROUP.values()
        for n, row in enumerate(group, start=1)
    )
    assert (
        values(
            ordering.with_group_row_number(rows, ["team"], order, "n", "size"),
            "id",
            "n",
            "size",
        )
        == expected
    )


def test_running_totals_accumulate_across_slices(rows, order):
    expected = [
        pair
        for group in SORTED_ROWS_BY_GROUP.values()
        for pair in zip((row[0] for row in group), accumulate(row[3] for row in group))
    ]
    assert values(
        ordering.with_running_totals(rows, ["team"], order, total=F.col("amount")),
        "id",
        "total",
    ) == sorted(expected)


@pytest.mark.parametrize("column, place", [("amount", 3), ("rank", 2)])
def test_runs_continue_across_slices_and_treat_nulls_as_equal(
    rows, order, column, place
):
    runs = (
        enumerate(groupby(group, key=lambda row: row[place]), start=1)
        for group in SORTED_ROWS_BY_GROUP.values()
    )
    expected = sorted(
        (row[0], n) for group_runs in runs for n, (_, run) in group_runs for row in run
    )
    assert (
        values(
            ordering.with_run_number(rows, ["team"], order, [column], "run"),
            "id",
            "run",
        )
        == expected
    )


@pytest.mark.parametrize("size", [14, 1000])
def test_paginate_and_concat_pages_preserve_all_rows_in_order(rows, size):
    pages = ordering.paginate(
        rows.withColumn("rank", -F.col("rank")),
        ["team"],
        ["rank", "id"],
        F.col("id"),
        size,
    )
    assert values(pages, "team", "page", "page_count", "item_count", "items") == [
        (
            team,
            start // size + 1,
            -(-len(group) // size),
            len(group),
            [row[0] for row in group[start : start + size]],
        )
        for team, group in SORTED_ROWS_BY_GROUP.items()
        for start in range(0, len(group), size)
    ]
    expected_items = [
        (team, [row[0] for row in group])
        for team, group in SORTED_ROWS_BY_GROUP.items()
    ]
    assert values(ordering.concat_pages(pages), "team", "items") == expected_items


@pytest.mark.parametrize("count", [3, 5000])
def test_top_per_group(rows, order, count):
    expected = sorted(
        (row[0], n)
        for group in SORTED_ROWS_BY_GROUP.values()
        for n, row in enumerate(group[:count], start=1)
    )
    assert (
        values(
            ordering.top_per_group(rows, ["team"], order, count), "id", "sort_position"
        )
        == expected
    )
