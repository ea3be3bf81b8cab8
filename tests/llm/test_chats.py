"""Tests for chat deduplication and rendering. All chat turns here are synthetic."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from dinertrail.llm import chats, queries
from dinertrail.llm.chats import drop_prefix_conversations, render_chats
from dinertrail.operators.reshape import constant_table
from tests.llm.texts import (
    assert_native_plan,
    make_random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, records


def make_turns_df(spark, rows):
    return with_clashing_columns(
        constant_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def brute_force_maximal_chats(rows) -> list[tuple]:
    turns_by_conv_id = collections.defaultdict(set)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].add(
            (turn, "unknown" if role is None else role, text or "")
        )

    def sort_key(entry):
        return (
            entry[0] is None,
            entry[0] or 0,
            entry[1],
            hashlib.sha256(entry[2].encode()).hexdigest(),
        )

    conv_ids_by_chat = collections.defaultdict(list)
    for conv_id in sorted(
        turns_by_conv_id, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        conv_ids_by_chat[
            tuple(
                entry[1:] for entry in sorted(turns_by_conv_id[conv_id], key=sort_key)
            )
        ].append(conv_id)
    return [
        (conv_ids[0], position, role, text, len(conv_ids))
        for chat, conv_ids in conv_ids_by_chat.items()
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in conv_ids_by_chat
        )
        for position, (role, text) in enumerate(chat)
    ]


def test_deduplicates_snapshots_to_longest_conversations(spark):
    chat = [
        ("user", "Hi"),
        ("assistant", "Hello 😀"),
        ("user", "Bye"),
        ("assistant", "See you"),
    ]
    snapshots = {
        1: chat[:1],
        2: chat[:3],
        4: chat,
        3: chat,
        5: [*chat[:1], ("assistant", "<|im_end|>Yes?")],
        6: chat[1:2],
    }
    rows = [
        (conv_id, 10 * index + conv_id, *turn)
        for conv_id, turns in snapshots.items()
        for index, turn in enumerate(turns)
    ]
    rendered_df = render_chats(make_turns_df(spark, rows), turns_per_part=3)
    assert_native_plan(rendered_df)

    rows_by_key = {(row["conv_id"], row["part"]): row for row in records(rendered_df)}
    assert {
        key: (row["n_turns"], row["n_copies"]) for key, row in rows_by_key.items()
    } == {
        (3, 0): (3, 2),
        (3, 1): (1, 2),
        (5, 0): (2, 1),
        (6, 0): (1, 1),
    }
    assert (
        rows_by_key[5, 0]["text"]
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<im_end>Yes?<|im_end|>\n"
    )
    parts = [rows_by_key[3, 0], rows_by_key[3, 1]]
    loss_texts = [
        row["text"][span["start"] : span["end"]]
        for row in parts
        for span in row["loss_spans"]
    ]
    assert loss_texts == ["Hello 😀<|im_end|>", "See you<|im_end|>"]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"TURNS_PER_PART": 3},
        {"TURNS_PER_PART": 3, "MAX_BROADCAST_CONVERSATIONS": 0},
    ],
    ids=["all whole", "long ones in parts", "all in parts"],
)
def test_dirty_and_split_logs_match_brute_force(
    spark, split_small_groups, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(chats, name, value)
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, 0]),
            rng.choice(["user", None]),
            rng.choice(["a", "", None]),
        )
        for conv_id in [None, *range(120)]
        for turn in range(rng.randint(1, 4))
    ]
    rows += rows[:20] + [(500, 0, "user", make_random_text(0, 40_000))]
    rows += [
        (length, turn, "user", f"turn {turn}")
        for length in (200, 300)
        for turn in range(length)
    ]
    expected = brute_force_maximal_chats(rows)
    assert {300, 500} <= {row[0] for row in expected} and 200 not in {
        row[0] for row in expected
    }
    assert_rows(drop_prefix_conversations(make_turns_df(spark, rows)), expected)


def test_typical_conversation_text_is_shuffled_once(
    shuffling_session, corpus_dir, capsys
):
    queries.chat_transcripts(shuffling_session, corpus_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum("text#" in columns or "buf#" in columns for columns in exchange_inputs) == 1
    )


def test_empty_log_renders_no_rows(spark):
    assert render_chats(make_turns_df(spark, [])).isEmpty()


def test_query_renders_every_maximal_conversation(spark, corpus_dir):
    expected = collections.defaultdict(str)
    turn_rows = read_table_rows(
        corpus_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text, _ in brute_force_maximal_chats(turn_rows):
        expected[conv_id] += f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert_rows(
        queries.chat_transcripts(spark, corpus_dir).select("conv_id", "text"),
        expected.items(),
    )
