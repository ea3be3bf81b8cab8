from __future__ import annotations

import collections
import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dinertrail.llm import queries
from dinertrail.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from dinertrail.llm.packing_plan import plan_layouts, sequence_count, allocate_slots
from dinertrail.operators.reshape import constant_table
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    encode_texts,
)
from tests.support import assert_rows, records


def split_into_chunks(rows, capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), token_ids in zip(rows, encode_texts(text for _, text in rows)):
        token_ids = np.array([*token_ids, 2], "<u4")
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return pieces


def check_and_count_sequences(packed_pieces: list[dict], capacity: int) -> int:
    tokens_by_sequence = collections.Counter()
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == tokens_by_sequence[piece["sequence_id"]]
        tokens_by_sequence[piece["sequence_id"]] += piece["length"]
    assert max(tokens_by_sequence.values()) <= capacity
    return len(tokens_by_sequence)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 30) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_allocates_one_slot_per_piece(counts, n_groups):
    layouts = plan_layouts(counts, 64, n_groups)
    assert all(0 < layout.tokens <= 64 for layout in layouts)
    assert {slots.length: slots.end_rank for slots in allocate_slots(layouts)} == counts


def test_plan_is_near_optimal_on_best_fit_worst_case():
    counts = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert sequence_count(plan_layouts(counts, 1000, 128)) <= 9000 * 1.001


def test_large_corpus_plan_is_compact_and_near_optimal():
    rng = random.Random(0)
    sampled_counts = collections.Counter(
        int(rng.lognormvariate(6.3, 1)) % 1023 + 1 for _ in range(100_000)
    )
    counts = {length: count * 10**5 for length, count in sampled_counts.items()}
    layouts = plan_layouts(counts, 1024, 128)
    assert (
        sequence_count(layouts)
        <= 1.002 * sum(length * count for length, count in counts.items()) / 1024
    )
    assert len(list(allocate_slots(layouts))) < 20_000


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(i, make_random_text(i, i)) for i in range(40)],
        (50, make_random_text(0, 20_000)),
    ]
    rows += [(51, "a" + " a" * 30), (52, "a" + " a" * 31)]
    rows += [(doc_id, "a frequent length") for doc_id in range(60, 160)]
    expected = split_into_chunks(rows, 32)
    packed_df = pack_pieces(tokenize_and_split(make_documents_df(spark, rows), 32), 32)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = records(assemble_sequences(packed_df, 32))
    assert len(sequences) == check_and_count_sequences(records(packed_df), 32)
    unpacked_pieces = [
        (doc_id, row["ids"][4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], row["n_tokens"]]
        )
    ]
    assert collections.Counter(unpacked_pieces) == collections.Counter(
        (piece[0], piece[-1]) for piece in expected
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "length int, no string, rank string, offset string"
    assert_rows(
        pack_pieces(constant_table(spark, [(3, "n", "r", "old")], schema), 8),
        [(3, "n", "r", 0, 0)],
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            constant_table(
                spark, [(length, "", "", "") for length in (None, 0, 9, 8)], schema
            ),
            8,
        )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(make_documents_df(spark, [])))
    ).isEmpty()


def test_query_packs_all_tokens_near_optimally(spark, corpus_dir):
    expected = split_into_chunks(
        read_table_rows(corpus_dir, "documents", "doc_id", "text"), 1024
    )
    packed_table = queries.packed_pieces(spark, corpus_dir).toArrow()
    assert_rows(
        packed_table.drop(["sequence_id", "offset"]),
        [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected],
    )
    assert check_and_count_sequences(records(packed_table), 1024) <= 1.01 * math.ceil(
        sum(piece[3] for piece in expected) / 1024
    )
