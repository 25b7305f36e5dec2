import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from partnerledger.llm.toxicity import (
    drop_toxic,
    ngram_hashes,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    table,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up placeholders for abusive words.
INSULTS = ("zorkwit", "Blargh", "snïvel", "quagmuck")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels where every sixth document is toxic and the first 600 are labelled."""
    rng, rows = random.Random(12), []
    for doc_id in range(900):
        words = generate_text(rng, rng.randint(5, 150)).split() + rng.sample(
            INSULTS, 2
        ) * (doc_id % 6 == 0)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    return documents(spark, rows + make_edge_case_rows()), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    docs, labels = corpus
    return train_toxicity(
        with_extra_columns(docs, "toxic", "lot", "features"),
        with_extra_columns(labels, "text"),
    )


def test_unlabelled_documents_are_classified_correctly(corpus, model):
    scored = score_toxicity(
        with_extra_columns(corpus[0], "score", "predicted"), model
    ).collect()
    assert len(scored) == 900 + len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert sorted(row.doc_id for row in scored if row.predicted) == list(
        range(0, 900, 6)
    )


def test_detects_insults_at_end_of_long_text_and_in_inflected_forms(spark, model):
    long_text = make_edge_case_rows()[5][1]
    texts = [
        long_text,
        f"{long_text} zorkwit blargh",
        "You ZORKWITS, (quagmucking)!",
        None,
    ]
    docs = with_extra_columns(documents(spark, enumerate(texts)), "score")
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and sorted(
        row.doc_id for row in filtered.collect()
    ) == [0, 3]
    assert "Exchange" not in get_executed_plan(filtered)


def reference_ngram_hashes(text: str | None) -> set[int]:
    """Extract each character n-gram as a substring and hash it one character at a time."""
    words = {
        f" {word} "
        for word in re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    }
    ngrams = {
        word[end - size : end]
        for word in words
        for size in (4, 6, 8)
        for end in range(size, len(word) + 1)
    }
    hashes = set()
    for ngram in ngrams:
        value = 0
        for character in ngram:
            value = (value ^ value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        hashes.add(value >> 10)
    return hashes


@pytest.mark.parametrize(
    "text", ["", "a b", "ÉTÉ,Long-word abcdeé", "x" * 2**20 + " then the rest"], ids=len
)
def test_features_are_character_ngrams_within_word_boundaries(text):
    assert set(
        np.concatenate(list(ngram_hashes(text.encode())))
    ) == reference_ngram_hashes(text)


def test_features_ratios_weights_and_scores_match_reference(corpus):
    docs = corpus[0].filter("doc_id BETWEEN 0 AND 599")
    model = train_toxicity(docs, corpus[1], min_chi_square=4, penalty=2)
    rows = [
        (reference_ngram_hashes(row.text), row.doc_id % 6 == 0, row.score)
        for row in score_toxicity(docs, model).collect()
    ]
    counts = Counter()
    residuals = Counter()
    log_ratios = {}
    for hashes, is_toxic, score in rows:
        counts.update((ngram, is_toxic) for ngram in hashes)
        residuals.update(dict.fromkeys(hashes, is_toxic - score))
    for ngram in residuals:
        n_toxic = counts[ngram, True]
        n_clean = counts[ngram, False]
        if (
            600 * (n_toxic * 500 - n_clean * 100) ** 2
            >= 4 * (n_toxic + n_clean) * (600 - n_toxic - n_clean) * 100 * 500
            > 0
        ):
            log_ratios[ngram] = math.log(
                (n_toxic + 1 / 6) / 100 / ((n_clean + 5 / 6) / 500)
            )
    weights = dict(zip(model.ngrams.tolist(), model.weights))
    assert weights.keys() == log_ratios.keys() and len(log_ratios) > 3000
    # At the optimum, each scaled feature's L2 penalty gradient balances the residuals of the documents containing it.
    assert weights == pytest.approx(
        {ngram: ratio**2 * residuals[ngram] / 2 for ngram, ratio in log_ratios.items()},
        abs=1e-4,
    )
    for hashes, _, score in rows:
        assert score == pytest.approx(
            1
            / (
                1
                + math.exp(
                    -model.bias
                    - sum(weights.get(ngram_hash, 0) for ngram_hash in hashes)
                )
            )
        )


def test_model_is_independent_of_partitioning_and_join_strategy(
    corpus, model, monkeypatch, configure
):
    monkeypatch.setattr("partnerledger.llm.text_joins.MAX_BROADCAST_ENTRIES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    retrained = train_toxicity(corpus[0].repartition(5), corpus[1])
    assert np.array_equal(retrained.ngrams, model.ngrams) and np.array_equal(
        retrained.weights, model.weights
    )


def test_model_trained_on_small_sample_remains_accurate(corpus):
    sampled_model = train_toxicity(*corpus, fit_rows=200)
    assert (
        score_toxicity(corpus[0], sampled_model)
        .filter("doc_id < 900 AND predicted != int(doc_id % 6 = 0)")
        .count()
        <= 9
    )


@pytest.mark.parametrize("labels", [[], [(9001, 0), (9004, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    assert drop_toxic(
        docs, train_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    ).count() == len(make_edge_case_rows())


def test_empty_table_returns_no_scores(spark, corpus):
    empty_docs = documents(spark, [])
    assert score_toxicity(empty_docs, train_toxicity(empty_docs, corpus[1])).isEmpty()
