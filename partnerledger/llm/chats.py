"""Render chat logs as training text, dropping snapshots that are prefixes of a longer conversation.

A service that logs the full history with every request stores many growing snapshots of one
conversation. A rolling hash after every turn identifies them: a snapshot's final hash matches a prefix
hash of another conversation. The hash is a running sum of terms keyed by position, so even a single
huge conversation is hashed in parts across the cluster. That step uses only digests, and a Bloom
filter of the retained ids then keeps snapshot text out of the shuffle that groups the remaining turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerledger.llm.text_joins import join_texts, split_by_bloom_filter
from partnerledger.llm.texts import MAX_DOC_ID, null_to_empty
from partnerledger.operators.ordering import with_running_totals
from partnerledger.sources.scratch import materialize

TURN_KEY = ["conv_id", "turn", "digest"]
PART_KEY = ["conv_id", "part"]
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"

# 1-based offsets of the eight-byte slices of a turn's digest that feed each half of the rolling hash.
HASH_HALF_OFFSETS = {"high": 1, "low": 9}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) that is not a prefix of a longer one.

    Conversations are compared by their ordered roles and texts, regardless of turn numbering. Exact
    duplicates are collapsed to the lowest ``conv_id`` and counted in ``copies``.

    Returns ``conv_id``, ``turn_count``, ``copies``, ``part`` (0-based), ``part_count``, ``offset``, ``text``
    and ``loss_spans``. Parts of ``turns_per_part`` turns exist only for parallelism: each starts at its
    ``offset`` in the full conversation text, and ``merge_chat_parts`` concatenates them. The spans
    (``start`` and exclusive ``end``, in code points of the full text) cover the text and closing
    marker of trained roles. Markers inside a role or text are escaped with a zero-width space.

    Duplicate rows count once. Null turn numbers sort last, and ties are broken by the SHA-256 of role
    and text. A null role becomes ``unknown``, null text becomes empty and text is never truncated.
    Extra columns and rows with a null ``conv_id`` are dropped; empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce("turn", F.lit(MAX_DOC_ID)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        null_to_empty("text").alias("text"),
    )
    turns = _assign_parts(
        turns.withColumn("digest", _turn_digest(F.col("role"), F.col("text"))),
        turns_per_part,
        template,
    )
    retained = materialize(
        _find_maximal_conversations(_with_prefix_hashes(turns, turns_per_part))
    )
    candidate_turns, _ = split_by_bloom_filter(turns, retained, "conv_id")
    with_part_count = retained.withColumn(
        "part_count", F.expr(f"(turn_count - 1) div {turns_per_part} + 1")
    )
    parts = with_part_count.withColumn(
        "part", F.expr("explode(sequence(0, part_count - 1))")
    )
    return _render_parts(
        _collect_turns(candidate_turns).join(parts, PART_KEY), template
    )


def merge_chat_parts(parts: DataFrame) -> DataFrame:
    """Merge ``format_chats`` output into one row per conversation. Text and spans are independent of part size.

    Single-part conversations are not shuffled. A multi-part conversation must fit in a single column value.
    """
    chat_columns = ["conv_id", "turn_count", "copies"]
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "text", "loss_spans")))
    multi_part = parts.filter("part_count > 1").groupBy(*chat_columns)
    merged = multi_part.agg(
        F.array_join(sorted_parts["text"], ""), F.flatten(sorted_parts["loss_spans"])
    )
    return (
        parts.filter("part_count = 1")
        .select(*chat_columns, "text", "loss_spans")
        .union(merged)
    )


def _turn_digest(role: Column, text: Column) -> Column:
    return F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16
    )


def _assign_parts(
    turns: DataFrame, turns_per_part: int, template: ChatTemplate
) -> DataFrame:
    """Add ``part`` and ``offset`` to each turn. A part's minimum ``offset`` is its start in the rendered text.

    Only conversations with more than ``turns_per_part`` rows need row numbering.
    """
    long_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    long_chats, short_chats = (
        join_texts(turns, long_ids, "conv_id", how) for how in ("inner", "left_anti")
    )
    turn_lengths = long_chats.select(
        *TURN_KEY,
        F.length(_render_turn(F.struct("role", "text"), template).text).alias("chars"),
    ).distinct()
    totals = with_running_totals(
        turn_lengths, ["conv_id"], TURN_KEY[1:], position=F.lit(1), reach=F.col("chars")
    )
    assignments = totals.selectExpr(
        *TURN_KEY,
        f"(position - 1) div {turns_per_part} AS part",
        "reach - chars AS offset",
    )
    single_part = short_chats.withColumns({"part": F.lit(0), "offset": F.lit(0)})
    return (
        long_chats.dropDuplicates(TURN_KEY)
        .join(assignments, TURN_KEY)
        .unionByName(single_part)
    )


def _with_prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each distinct turn's ``position``, ``turn_count`` and both halves of the prefix hash through that turn.

    Each part is summed independently, and one aggregate row per part carries its totals into later parts.
    """
    part_window = Window.partitionBy(*PART_KEY).orderBy(*TURN_KEY[1:])
    conv_window = Window.partitionBy("conv_id")
    hash_terms = {
        half: F.xxhash64("position", F.substring("digest", start, 8)).cast(
            "decimal(20,0)"
        )
        for half, start in HASH_HALF_OFFSETS.items()
    }
    hashed_turns = (
        turns.select(*TURN_KEY, "part")
        .repartition(*PART_KEY)
        .distinct()
        .withColumn(
            "position",
            F.col("part") * turns_per_part + F.row_number().over(part_window),
        )
        .withColumns(hash_terms)
    )
    part_sums = hashed_turns.groupBy(*PART_KEY).agg(
        F.count("*").alias("turns"), *(F.sum(half).alias(half) for half in hash_terms)
    )
    preceding_sums = F.struct(
        *(
            (F.sum(half).over(conv_window.orderBy("part")) - F.col(half)).alias(half)
            for half in hash_terms
        )
    )
    part_prefixes = part_sums.select(
        *PART_KEY,
        F.sum("turns").over(conv_window).alias("turn_count"),
        preceding_sums.alias("before"),
    )
    prefix_hashes = (
        (F.col("before")[half] + F.sum(half).over(part_window)).alias(half)
        for half in hash_terms
    )
    return hashed_turns.join(part_prefixes, PART_KEY).select(
        "conv_id", "turn_count", "position", *prefix_hashes
    )


def _find_maximal_conversations(prefix_hashes: DataFrame) -> DataFrame:
    """Return the lowest ``conv_id``, ``turn_count`` and ``copies`` of each conversation that is not a prefix of a longer one.

    Both sides of the anti-join are deduplicated by hash, so a common opening turn does not become a hot key.
    """
    join_keys = ["position", *HASH_HALF_OFFSETS]
    proper_prefixes = (
        prefix_hashes.filter("position < turn_count").select(*join_keys).distinct()
    )
    by_final_hash = prefix_hashes.filter("position = turn_count").groupBy(*join_keys)
    conversations = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    return conversations.join(proper_prefixes, join_keys, "left_anti").selectExpr(
        "conv_id", "position AS turn_count", "copies"
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's distinct ``turns`` into a sorted array. Digests are recomputed to avoid shuffling them."""

    def to_sortable_struct(turn: Column) -> Column:
        return F.struct(
            turn.turn,
            _turn_digest(turn.role, turn.text),
            turn.role.alias("role"),
            turn.text.alias("text"),
        )

    distinct_turns = F.collect_set(F.struct("turn", "role", "text")).alias("turns")
    parts = turns.groupBy(*PART_KEY).agg(
        F.min("offset").alias("offset"), distinct_turns
    )
    return parts.withColumn(
        "turns", F.sort_array(F.transform("turns", to_sortable_struct))
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Return a turn's rendered ``text`` and the offset where its loss span starts (null for untrained roles)."""
    header = F.concat(
        F.lit(template.opening), _escape_markers(turn.role, template), F.lit("\n")
    )
    text = F.concat(
        header, _escape_markers(turn.text, template), F.lit(f"{template.closing}\n")
    )
    loss_start = F.when(turn.role.isin(*template.trained_roles), F.length(header))
    return F.struct(text.alias("text"), loss_start.alias("trained_from"))


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def append_span(acc: Column, rendered_turn: Column) -> Column:
        offset = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["end"] + 1, F.col("offset")
        )
        start = offset + rendered_turn.trained_from
        end = offset + F.length(rendered_turn.text) - 1
        return F.concat(acc, F.array(F.struct(start.alias("start"), end.alias("end"))))

    spans = F.aggregate(
        "blocks",
        F.array().cast("array<struct<start: bigint, end: bigint>>"),
        append_span,
    )
    return parts.withColumn(
        "blocks", F.transform("turns", lambda turn: _render_turn(turn, template))
    ).select(
        "conv_id",
        "turn_count",
        "copies",
        "part",
        "part_count",
        "offset",
        F.array_join("blocks.text", "").alias("text"),
        F.filter(spans, lambda span: span["start"].isNotNull()).alias("loss_spans"),
    )


def _escape_markers(text: Column | str, template: ChatTemplate) -> Column:
    """Escape template markers with a zero-width space so that the text cannot inject a turn."""
    for marker in (template.opening, template.closing):
        text = F.replace(
            text, F.lit(marker), F.lit(marker[:1] + ZERO_WIDTH_SPACE + marker[1:])
        )
    return text
