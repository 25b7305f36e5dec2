import random

import pytest

from partnerledger.llm.line_dedup import remove_repeated_lines, winnow
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
    with_extra_columns,
)


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_words: int
) -> list[tuple[str, int]]:
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(start, len(nonblank_indices)):
                run = tuple(lines[i].strip() for i in nonblank_indices[start : end + 1])
                if run in seen and (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                ):
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                seen.add(run)
        results.append(
            (
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def run_line_dedup(spark, texts, **thresholds):
    rows = (
        remove_repeated_lines(
            documents(spark, list(enumerate(texts))[::-1]), **thresholds
        )
        .orderBy("doc_id")
        .collect()
    )
    return [(row.text, row.removed_lines) for row in rows]


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(3, 1000), (3, 6), (5, 9), (2, 1)]
)
def test_winnowing_matches_brute_force(spark, many_slices, min_lines, min_words):
    rng = random.Random(min_lines)
    common_lines = [
        "Home",
        " Home\r",
        "",
        "  ",
        *(generate_text(rng, count) for count in (1, 1, 2, 2, 3, 5, 10)),
    ]
    texts = [
        "\n".join(
            rng.choice([*common_lines, generate_text(rng, 4)])
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(150)
    ]
    expected = brute_force_line_dedup(texts, min_lines, min_words)
    assert 0 < sum(removed == 0 for _, removed in expected) < 100
    assert (
        run_line_dedup(spark, texts, min_lines=min_lines, min_words=min_words)
        == expected
    )


def test_detects_repeated_run_whose_lines_first_appeared_separately(spark):
    texts = ["a\nx\nb\ny\nc", "top\na\nb\nc", "a\n\nb\nc\nend", "a\nb"]
    assert run_line_dedup(spark, texts) == [
        (texts[0], 0),
        (texts[1], 0),
        ("end", 4),
        ("a\nb", 0),
    ]


def test_removes_repeated_fifty_word_passage_on_a_single_line(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 50)
    short_passage = generate_text(rng, 49)
    texts = [
        f"{passage}\none\n{short_passage}",
        f"two\n{passage}\nthree\n{short_passage}",
        "\n".join(["again"] * 20_000),
    ]
    assert run_line_dedup(spark, texts) == [
        (texts[0], 0),
        (f"two\nthree\n{short_passage}", 1),
        ("again", 19_999),
    ]


def test_output_is_unchanged_when_removals_exceed_broadcast_limit(
    spark, monkeypatch, configure
):
    monkeypatch.setattr("partnerledger.llm.text_joins.MAX_BROADCAST_ENTRIES", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = remove_repeated_lines(
        documents(spark, [(doc_id, f"{doc_id}\na\nb\nc") for doc_id in range(3)])
    )
    assert sorted(row.text for row in result.collect()) == ["0\na\nb\nc", "1", "2"]
    broadcast_joins = [
        line
        for line in get_executed_plan(result).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and all("[word#" in line for line in broadcast_joins)


def test_fingerprints_are_sparse_and_cover_every_window():
    *_, anchors = winnow(
        "\n".join(map(str, range(2000))).encode(), min_lines=9, min_words=50
    )
    positions = [-1, *(position for position, _ in anchors), 2000]
    assert max(after - before for before, after in zip(positions, positions[1:])) <= 9
    assert len(anchors) < 0.25 * 2000


def test_handles_edge_case_rows_extra_columns_and_empty_tables(spark):
    rows = make_edge_case_rows()
    long_text = rows[5][1]
    docs = with_extra_columns(
        documents(spark, [*rows, (None, long_text), (9999, long_text)]),
        "document",
        "lines",
        "removed_runs",
    )
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    expected = [(doc_id, text, "document", []) for doc_id, text, _ in rows]
    expected += [(doc_id, "", "document", [(0, 1749)]) for doc_id in (None, 9999)]
    actual = [
        (row.doc_id, row.text, row.document, list(map(tuple, row.removed_runs)))
        for row in result.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert remove_repeated_lines(docs.limit(0)).isEmpty()
