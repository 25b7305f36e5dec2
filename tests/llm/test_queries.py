"""Tests for the queries and the corpus pipeline, using sample tables and edge-case rows."""

import random
import zlib
from collections import Counter
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from partnerledger.equivalents import equivalent_sql
from partnerledger.llm import queries
from partnerledger.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    table,
    with_extra_columns,
)
from tests.llm.test_mixing import reference_budget_allocation
from tests.support import assert_same_rows


def read_column_by_doc_id(data_dir, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.formatted_chats,
        queries.similar_documents,
        queries.benchmark_rankings,
        queries.top_collocations,
    ],
)
def test_query_matches_equivalent_sql(spark, samples, query):
    with duckdb.connect() as conn:
        for name in ("pages", "conversations", "documents", "benchmark"):
            conn.read_parquet(str(samples / "sf0.01" / f"{name}.parquet")).create_view(
                name
            )
        assert_same_rows(
            query(spark, str(samples / "sf0.01")),
            conn.sql(equivalent_sql(query)).to_arrow_table(),
        )


def test_mix_meets_each_source_target(spark, samples):
    rows = queries.mixed_sources(spark, str(samples / "sf0.01")).collect()
    texts = read_column_by_doc_id(samples / "sf0.01", "documents", "text")
    assert {row.doc_id: row["size"] for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    sizes = {row.source: row.source_size for row in rows}
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    for source, target in reference_budget_allocation(sizes, weights, 1.0).items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            source_rows[0].target == pytest.approx(target)
            and sum(row["size"] for row in source_rows) == sizes[source]
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
    assert all(
        row.taken_by_tenth <= row.taken_by_half <= row.taken <= 3 * row["size"]
        for row in rows
    )


def test_shards_are_balanced_and_include_checksums(spark, samples):
    rows = queries.sharded_documents(spark, str(samples / "sf0.01")).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_doc_id(
            samples / "sf0.01", "documents", "text"
        ).items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    shard_sizes = [
        sum(row["size"] for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert (
        max(shard_sizes) < 1.05 * sum(shard_sizes) / 16
        and min(shard_sizes) > 0.8 * sum(shard_sizes) / 16
    )


def test_toxicity_is_predicted_for_held_out_documents(spark, samples):
    toxic_labels = read_column_by_doc_id(samples / "sf0.1", "labels", "toxic")
    rows = queries.toxicity_scores(spark, str(samples / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (toxic_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in toxic_labels
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_quality_verdicts_agree_with_held_out_labels(spark, samples, tmp_path):
    quality_labels = read_column_by_doc_id(samples / "sf0.1", "labels", "quality")
    data_dir = str(samples / "sf0.1")
    queries.read_table(spark, data_dir, "labels").filter(
        ~queries.held_out()
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rows = (
        queries.quality_verdicts(spark, str(tmp_path))
        .filter(queries.held_out())
        .filter("NOT base_failed")
        .collect()
    )
    confusion_matrix = Counter(
        (quality_labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in quality_labels
    )
    assert (
        confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
    )


def test_packing_line_dedup_and_simhash_account_for_every_document(spark, samples):
    texts = read_column_by_doc_id(samples / "sf0.01", "documents", "text")
    data_dir = str(samples / "sf0.01")
    first_chunk_counts = Counter(
        chunk.doc_id
        for chunk in queries.packed_documents(spark, data_dir)
        .filter("start = 0")
        .collect()
    )
    assert first_chunk_counts == Counter(
        doc_id for doc_id, text in texts.items() if split_words(text)
    )
    deduplicated = queries.deduplicated_lines(spark, data_dir).collect()
    assert len(deduplicated) == len(texts)
    assert all(
        (row.text == texts[row.doc_id]) == (row.removed_lines == 0)
        for row in deduplicated
    )
    components = {
        (texts[row.doc_id], row.component_id)
        for row in queries.simhash_groups(spark, data_dir).collect()
    }
    assert sorted(text for text, _ in components) == sorted(set(texts.values()))


def test_line_dedup_does_not_require_n_chars_column(spark):
    docs = table(
        spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")], "doc_id bigint, text string"
    )
    assert sorted(
        map(tuple, corpus_pipeline.line_dedup(spark, docs, "").collect())
    ) == [(1, "a\nb\nc"), (2, "d")]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(17)
    rows = [(doc_id, generate_text(rng, 80), "ab"[doc_id % 2]) for doc_id in range(100)]
    # "zorkwit" is a made-up placeholder for an abusive word.
    rows += [
        (doc_id, f"{generate_text(rng, 20)} zorkwit", "a") for doc_id in range(100, 140)
    ]
    base_text = generate_text(rng, 45)
    rows += [
        (200, f"new\n{rows[0][1]}", "a"),
        (201, rows[1][1], "a"),
        (202, base_text, "b"),
    ]
    rows += [(203, base_text.replace(" ", "  "), "b"), *make_edge_case_rows()]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = input_docs = with_extra_columns(
        documents(spark, rows),
        "score",
        "removed_lines",
        "size",
        "mixes",
        "carried",
        "a.b",
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        output_rows = docs.collect()
        assert all(
            row.n_chars == len(row.text or "")
            and list(row[5:]) == input_docs.columns[5:]
            for row in output_rows
        )
        ids_by_stage[name] = Counter(row.doc_id for row in output_rows)
    assert Counter(row[0] for row in rows) - ids_by_stage["toxicity"] == Counter(
        range(100, 140)
    )
    assert ids_by_stage["toxicity"] - ids_by_stage["line_dedup"] == Counter([201])
    assert ids_by_stage["line_dedup"] - ids_by_stage["simhash_near_dedup"] == Counter(
        [203, 9002, 9003, 9007]
    )
    assert ids_by_stage["mixing"][200] == 3 and {
        row.text for row in output_rows if row.doc_id == 200
    } == {"new"}

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
        == ids_by_stage["mixing"]
    )
    assert len({chunk.sequence_id for chunk in chunks if chunk.doc_id == 200}) == 3


def test_pipeline_runs_on_empty_tables_and_resumes_after_interruption(
    spark, tmp_path, out, stop_at
):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with stop_at("mixing"):
        corpus_pipeline.run(spark, str(tmp_path), out)
    with patch.object(
        corpus_pipeline,
        "train_toxicity",
        side_effect=AssertionError("this stage was finished"),
    ):
        assert corpus_pipeline.run(spark, str(tmp_path), out).isEmpty()
