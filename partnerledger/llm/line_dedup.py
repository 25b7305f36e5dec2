"""Corpus-wide deduplication of repeated runs of lines.

Winnowing (Schleimer et al., 2003) selects the line with the minimum hash in each window. Here a window
is a minimal run that qualifies for removal, so two occurrences of such a run are guaranteed to share
a fingerprint. Positions with a repeated fingerprint are then extended left and right into spans.

Spans are grouped rather than compared pairwise, so the cost stays linear even for a line on a third of
all pages, and each occurrence is still matched to the first one with the same context. A span extends
at most one window; the next fingerprint covers the lines beyond it, and the spans are then merged.
"""

from functools import partial
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerledger.llm.text_joins import join_texts
from partnerledger.llm.texts import (
    document_sort_key,
    evaluate_once,
    apply_text_udf,
    unused_column_name,
)
from partnerledger.operators.joins import lookup_join, semi_join
from partnerledger.sources.scratch import materialize

WINNOWING_SCHEMA = (
    "struct<numbers: array<int>, hashes: array<bigint>, words_before: array<int>,"
    " anchors: array<struct<position: int, fingerprint: bigint>>>"
)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove runs of lines that duplicate an earlier run from ``docs`` (``doc_id``, ``text``).

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. Runs are ordered by
    document id, then by position, so the first occurrence of every line is kept. Leading and trailing
    whitespace is ignored when comparing lines. Blank lines neither count toward nor break a run, and
    are removed only when inside one.

    Returns every row with the deduplicated ``text``, its ``removed_runs`` (zero-based ``first_line`` and
    ``last_line``) and the ``removed_lines`` count. Null texts stay null. Rows with the same id and text
    are treated as one document and get the same result; other rows that share an id are ordered by text
    hash, and null ids sort last. Texts are never truncated, empty input gives empty output, and existing
    ``removed_runs`` and ``removed_lines`` columns are overwritten.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    lines = apply_text_udf(
        partial(winnow, min_lines=min_lines, min_words=min_words), WINNOWING_SCHEMA
    )
    winnowed = docs.select(
        document_sort_key().alias("document"), lines.alias("lines")
    ).select("document", "lines.*")
    anchors = _explode_fingerprints(materialize(winnowed), min_lines - 1)
    duplicate_fingerprints = (
        anchors.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    spans = materialize(
        _build_candidate_spans(
            semi_join(anchors, duplicate_fingerprints), min_lines, min_words
        )
    )

    join_key = unused_column_name(docs, "document")
    removals = _merge_spans(_find_duplicate_spans(spans)).withColumnRenamed(
        "document", join_key
    )
    runs = F.coalesce("removed_runs", F.array())
    output_columns = {
        "text": F.when(F.col("removed_runs").isNull(), F.col("text")).otherwise(
            _remove_runs(F.col("text"), runs)
        ),
        "removed_runs": runs,
        "removed_lines": F.aggregate(
            runs, F.lit(0), lambda acc, run: acc + run.last_line - run.first_line + 1
        ),
    }
    keyed_docs = docs.drop("removed_runs").withColumn(join_key, document_sort_key())
    return (
        join_texts(keyed_docs, removals, join_key, "left", F.size("removed_runs"))
        .withColumns(output_columns)
        .drop(join_key)
    )


def winnow(
    text: bytes, min_lines: int, min_words: int
) -> tuple[list, list, list, list]:
    """Return the line numbers, hashes and word offsets of a text's non-blank lines, plus its window minima.

    The fingerprint and hash are the two halves of one 128-bit digest, and a match requires both.
    """
    lines = {
        line_number: line
        for line_number, raw_line in enumerate(text.split(b"\n"))
        if (line := raw_line.strip())
    }
    digests = [xxhash.xxh3_128_intdigest(line) for line in lines.values()]
    word_offsets = list(
        accumulate(
            (len(line.split(None, min_words)) for line in lines.values()), initial=0
        )
    )

    def meets_min_length(start: int, end: int) -> bool:
        return (
            end - start >= min_lines
            or word_offsets[end] - word_offsets[start] >= min_words
        )

    minima, start = set(), 0
    for end in range(1, len(digests) + 1):
        if meets_min_length(start, end):
            while meets_min_length(start + 1, end):
                start += 1
            minima.add(min(reversed(range(start, end)), key=digests.__getitem__))
            start += 1
    hashes = [digest % 2**64 - 2**63 for digest in digests]
    return (
        list(lines),
        hashes,
        word_offsets,
        [(position, (digests[position] >> 64) - 2**63) for position in sorted(minima)],
    )


def _explode_fingerprints(winnowed: DataFrame, radius: int) -> DataFrame:
    """Return one row per fingerprint with the lines within ``radius`` of it. ``centre`` indexes the anchor line."""
    start = F.greatest(F.col("position") - radius, F.lit(0))
    return winnowed.select("*", F.inline("anchors")).select(
        "document",
        "fingerprint",
        (F.col("position") - start).alias("centre"),
        F.slice("numbers", start + 1, 2 * radius + 1).alias("numbers"),
        F.slice("hashes", start + 1, 2 * radius + 1).alias("hashes"),
        F.slice("words_before", start + 1, 2 * radius + 2).alias("words_before"),
    )


def _build_candidate_spans(
    anchors: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Generate every span around an anchor that is long enough to remove, with its ``content`` hash."""
    extents = [
        F.struct(F.lit(left).alias("left"), F.lit(right).alias("right"))
        for left in range(min_lines)
        for right in range(min_lines - left)
    ]
    first = F.col("centre") - F.col("left")
    last = F.col("centre") + F.col("right")
    line_count = last - first + 1
    word_count = F.get("words_before", last + 1) - F.get("words_before", first)
    return (
        anchors.select("*", F.inline(F.array(*extents)))
        .filter(
            (first >= 0)
            & (last < F.size("hashes"))
            & ((line_count >= min_lines) | (word_count >= min_words))
        )
        .select(
            "fingerprint",
            F.xxhash64(F.slice("hashes", first + 1, line_count)).alias("content"),
            "document",
            F.get("numbers", first).alias("first_line"),
            F.get("numbers", last).alias("last_line"),
        )
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the distinct spans that duplicate an earlier span."""
    join_keys = ["fingerprint", "content"]
    location = F.struct("document", "first_line")
    first_occurrences = (
        spans.groupBy(*join_keys)
        .agg(F.min(location).alias("origin"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    duplicates = lookup_join(spans, first_occurrences, join_keys).filter(
        location > F.col("origin")
    )
    return duplicates.select("document", "first_line", "last_line").distinct()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``removed_runs``."""
    doc_window = Window.partitionBy("document").orderBy("first_line", "last_line")
    prev_max_end = F.max("last_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("first_line") > prev_max_end + 1)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("document", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias(
                "removed_runs"
            )
        )
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    """Remove ``runs`` from ``text``. Lines are fetched by index because ``slice`` would scan all of them on each call."""

    def get_gap_lines(lines: Column, index: Column) -> Column:
        start = F.coalesce(F.get(runs, index - 1).last_line + 1, F.lit(0))
        end = F.coalesce(F.get(runs, index).first_line, F.size(lines))
        line_numbers = F.when(start < end, F.sequence(start, end - 1)).otherwise(
            F.array()
        )
        return F.transform(line_numbers, lambda line_number: lines[line_number])

    gap_indices = F.sequence(F.lit(0), F.size(runs))
    retained_lines = evaluate_once(
        F.split(text, "\n"),
        lambda lines: F.flatten(
            F.transform(gap_indices, lambda index: get_gap_lines(lines, index))
        ),
    )
    return F.array_join(retained_lines, "\n")
