"""Deduplicate chat logs and render them as training text.

A chat service logs the full history with every request, so one conversation arrives as many snapshots, each a prefix
of the next. Training on all of them would repeat the early turns. To deduplicate them, each turn gets a rolling hash
of the conversation up to that turn. A conversation whose final hash matches a non-final hash of another is a prefix,
and is removed with an anti-join. Deduplication shuffles hashes instead of text. The text of a conversation that fits
in one part is then shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from dinertrail.llm.columns import digest, null_to_empty
from dinertrail.operators.ordering import SortedGroups, lead, row_number, running_sum
from dinertrail.operators.skew import look_up
from dinertrail.storage.scratch import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

# Broadcast limit for the ids of large conversations (longer than one part). Above it, all are assembled as large.
MAX_BROADCAST_CONVERSATIONS = 100_000

# ChatML start and end markers.
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"
_CHATML_MARKER_PATTERN = r"<\|(im_start|im_end)\|>"


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one and return the remaining turns.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbers. Among duplicates, the
    one with the smallest id is kept. Turns are ordered by ``turn``, nulls last, with ties broken by role and then by
    the SHA-256 of the text. Duplicate rows count once. A null role becomes ``unknown`` and null text becomes empty.
    Rows with a null ``conv_id`` form one conversation, whose id sorts last. Empty input returns no rows.

    Args:
        turns: ``conv_id``, ``turn``, ``role`` and ``text``. Conversations and texts may be of any length.

    Returns:
        ``conv_id``, 0-based ``position``, ``role``, ``text``, and ``n_copies`` (the number of identical conversations).
    """
    return _build_maximal_parts(turns, TURNS_PER_PART).select(
        "conv_id", inline("turns"), "n_copies"
    )


def _build_maximal_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_copies`` and ordered ``turns`` (position, role, text) per retained part."""
    # Structs compare equal even when their fields are null, so they work as null-safe join keys.
    conversation_key = struct(isnull("conv_id").alias("unnamed"), "conv_id").alias(
        "conversation"
    )
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    text = null_to_empty("text").alias("text")
    normalized = turns.select(conversation_key, "turn", role, text)

    turn_keys = materialize(
        normalized.groupBy("conversation", _build_turn_key()).agg(
            count("*").alias("n_rows")
        )
    )
    prefixes = materialize(_with_prefix_hashes(turn_keys))
    distinct_conversations = (
        prefixes.filter("is_last")
        .groupBy("prefix_hash")
        .agg(F.min("conversation").alias("conversation"), count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter("NOT is_last").select("prefix_hash").distinct()
    maximal = distinct_conversations.join(
        proper_prefixes, "prefix_hash", "left_anti"
    ).drop("prefix_hash")

    large_ids = prefixes.filter(
        col("is_last") & (col("rows_so_far") > turns_per_part)
    ).select("conversation")
    n_large = large_ids.count()
    if n_large == 0:
        return _assemble_small_conversations(normalized, maximal)
    if n_large > MAX_BROADCAST_CONVERSATIONS:
        return _assemble_large_conversations(
            normalized, prefixes, maximal, turns_per_part
        )
    small_conv_turns = normalized.join(
        broadcast(large_ids), "conversation", "left_anti"
    )
    large_conv_turns, large_conv_prefixes = (
        df.join(broadcast(large_ids), "conversation") for df in (normalized, prefixes)
    )
    large_conv_parts = _assemble_large_conversations(
        large_conv_turns, large_conv_prefixes, maximal, turns_per_part
    )
    return _assemble_small_conversations(small_conv_turns, maximal).unionByName(
        large_conv_parts
    )


def _build_turn_key() -> Column:
    """Build the key used to sort and deduplicate turns within a conversation."""
    return struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        digest("text").alias("digest"),
    ).alias("step")


def _with_prefix_hashes(turn_keys: DataFrame) -> DataFrame:
    """Hash each prefix as two running sums of 64-bit (position, role, text) hashes, so partial sums can be merged."""
    sort_keys = [
        col("step.unnumbered"),
        col("step.turn"),
        col("step.role"),
        F.hex("step.digest"),
    ]
    sorted_groups = SortedGroups(turn_keys, ["conversation"], sort_keys)
    numbered = sorted_groups.with_folds(
        turn_keys, number=row_number(), rows_so_far=running_sum(col("n_rows"))
    )
    hash_sums = {
        salt: running_sum(
            xxhash64(lit(salt), "number", "step.role", "step.digest").cast(
                "decimal(28, 0)"
            )
        )
        for salt in ("low", "high")
    }
    return sorted_groups.with_folds(
        numbered, **hash_sums, next_number=lead(col("number"))
    ).select(
        "conversation",
        "step",
        "rows_so_far",
        (col("number") - 1).alias("position"),
        struct(*hash_sums).alias("prefix_hash"),
        isnull("next_number").alias("is_last"),
    )


def _assemble_small_conversations(turns: DataFrame, maximal: DataFrame) -> DataFrame:
    """Assemble conversations whose rows fit in one part. The join and the aggregation share a shuffle."""

    def with_position(row: Column, index: Column) -> Column:
        role = row["step"]["role"].alias("role")
        text = row["text"].alias("text")
        return struct(index.cast("bigint").alias("position"), role, text)

    sorted_turns = array_distinct(
        sort_array(collect_list(struct(_build_turn_key(), "text")))
    )
    return (
        maximal.join(turns, "conversation")
        .groupBy("conversation", "n_copies")
        .agg(transform(sorted_turns, with_position).alias("turns"))
        .select(
            "conversation.conv_id",
            lit(0).cast("bigint").alias("part"),
            "n_copies",
            "turns",
        )
    )


def _assemble_large_conversations(
    turns: DataFrame, prefixes: DataFrame, maximal: DataFrame, turns_per_part: int
) -> DataFrame:
    """Assemble conversations with any number of turns or duplicate rows, at the cost of shuffling their text twice."""
    keys = ["conversation", "step"]
    retained = look_up(
        prefixes.select(*keys, "position"),
        maximal,
        ["conversation"],
        spread_by=["position"],
        how="inner",
    )
    return (
        retained.join(
            turns.select("conversation", _build_turn_key(), "text").dropDuplicates(
                keys
            ),
            keys,
        )
        .groupBy(
            "conversation.conv_id",
            floor(col("position") / turns_per_part).alias("part"),
            "n_copies",
        )
        .agg(
            sort_array(collect_list(struct("position", "step.role", "text"))).alias(
                "turns"
            )
        )
    )


def render_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations retained by ``drop_prefix_conversations`` as ChatML text.

    Conversations longer than ``turns_per_part`` turns are split across rows, so none has to fit in a single task.
    Pipes are stripped from any ChatML marker inside a role or text, so that a message cannot inject a fake turn.

    Returns:
        ``conv_id``, 0-based ``part``, ``n_turns``, ``n_copies``, ``text``, and ``loss_spans``: the code point offsets
        (end exclusive) of each ``trained_role`` message, including its closing marker.
    """

    def format_message(turn: Column) -> Column:
        role, text = (
            regexp_replace(turn[name], _CHATML_MARKER_PATTERN, "<$1>")
            for name in ("role", "text")
        )
        return struct(
            (turn["role"] == trained_role).alias("trained"),
            concat(lit(_OPEN), role, lit("\n")).alias("head"),
            concat(text, lit(f"{_CLOSE}\n")).alias("body"),
        )

    parts = _build_maximal_parts(turns, turns_per_part).withColumn(
        "messages", transform("turns", format_message)
    )
    return parts.select(
        "conv_id",
        "part",
        size("messages").cast("bigint").alias("n_turns"),
        "n_copies",
        concat_ws(
            "", transform("messages", lambda msg: concat(msg["head"], msg["body"]))
        ).alias("text"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(message["head"])
        end = start + length(message["body"])
        new_spans = array_append(
            acc["spans"], struct(start.alias("start"), (end - 1).alias("end"))
        )
        return struct(
            end.alias("at"),
            when(message["trained"], new_spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial = struct(lit(0), array()).cast(
        "struct<at: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
