import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partnerledger.llm.packing import (
    PackingLimits,
    pack_best_fit,
    pack_documents,
    build_packed_sequences,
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


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from(["a", "b", "c", None]),
            st.integers(0, 5),
        ),
        max_size=40,
    )
)
def test_best_fit_matches_brute_force(chunks):
    bins, expected = [], []
    for length, source, cluster in chunks:
        candidates = []
        for bin_idx, bin_chunks in enumerate(bins):
            used = sum(chunk[0] for chunk in bin_chunks)
            sources = {source, *(chunk[1] for chunk in bin_chunks)}
            if used + length <= 12 and len(sources) <= 2 and sources != {"a", "b"}:
                candidates += (
                    []
                    if cluster in {chunk[2] for chunk in bin_chunks}
                    else [(-used, bin_idx)]
                )
        used, bin_idx = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_idx == len(bins))
        bins[bin_idx].append((length, source, cluster))
        expected.append((bin_idx, -used))
    columns = zip(*chunks) if chunks else ([], [], [])
    assert (
        list(pack_best_fit(*columns, PackingLimits(12, 2, (("a", "b"),)))) == expected
    )


def test_sequences_contain_every_word_once_and_respect_limits(spark, many_slices):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 20)
    rows = [
        (i, generate_text(rng, rng.randint(1, 260)), rng.choice("abcdd"))
        for i in range(400)
    ]
    rows += [(i, duplicate_text, "d") for i in range(400, 600)] + make_edge_case_rows()
    docs = with_extra_columns(
        documents(spark, rows),
        "size",
        "copy",
        "start",
        "length",
        "batch",
        "tokens",
        "sequence_id",
    )
    limits = PackingLimits(200, max_sources=2, kept_apart=(("a", "b"),))
    placements = pack_documents(docs, limits, batch_pieces=400)
    placement_rows = placements.collect()

    sequences = defaultdict(list)
    for chunk in placement_rows:
        sequences[chunk.sequence_id].append(chunk)
    assert to_sorted_tuples(
        (chunk.doc_id, chunk.length) for chunk in sequences.pop(None)
    ) == [
        (9001, 0),
        (9002, 0),
        (9003, 0),
    ]
    for chunks in sequences.values():
        sources = {chunk.source for chunk in chunks}
        assert len(sources) <= 2 and sources != {"a", "b"}
        assert len({chunk.cluster_id for chunk in chunks}) == len(chunks)
        positions = sorted(
            chunk.offset + i for chunk in chunks for i in range(chunk.length)
        )
        assert positions == list(range(len(positions))) and len(positions) <= 200
    assert sum(chunk.length for chunk in placement_rows) > 0.93 * 200 * len(sequences)

    actual = Counter()
    for row in build_packed_sequences(docs, placements).collect():
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            actual[doc_id, *row.tokens[start:end]] += 1
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text, _ in rows]
    assert actual == Counter(
        (key, *words[i : i + 200])
        for key, words in tokenized_docs
        for i in range(0, len(words), 200)
    )

    reordered = pack_documents(
        documents(spark, rows[::-1]).repartition(3), limits, batch_pieces=400
    )
    assert to_sorted_tuples(reordered.collect()) == to_sorted_tuples(placement_rows)


def test_custom_size_and_cluster_columns_override_defaults(spark):
    rows = [
        (1, "a", "s", 4, 7),
        (2, "b", "s", 3, 7),
        (3, "c", "s", 2, None),
        (4, "d", "s", None, None),
    ]
    docs = table(
        spark,
        rows,
        "doc_id int, text string, source string, n_tokens int, component_id int",
    )
    placements = pack_documents(
        docs, PackingLimits(10), size=F.col("n_tokens"), cluster=F.col("component_id")
    )
    expected = [(1, 0, 0), (2, 1, 0), (3, 0, 4), (4, None, None)]
    assert (
        to_sorted_tuples(placements.select("doc_id", "sequence_id", "offset").collect())
        == expected
    )


def test_empty_table_returns_no_placements(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_builds_only_selected_sequence_of_large_document(spark):
    docs = documents(spark, [(1, " ".join(map(str, range(1_000_000))))])
    (sequence,) = build_packed_sequences(
        docs, pack_documents(docs).filter("length < capacity")
    ).collect()
    assert sequence.tokens == [str(i) for i in range(488 * 2048, 1_000_000)]
