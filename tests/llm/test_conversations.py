"""Tests for conversation packing. All chat turns in this file are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    generate_text,
    token_ids,
    tokenizer_path,
    unpack_ids,
)
from wagebasket.llm import jobs
from wagebasket.llm.conversations import MaskedPiece, pack_conversations
from wagebasket.llm.packing import SequenceLimits, pack_pool
from wagebasket.operators import skew

BYTE_TOKENIZER = "byte_bpe_50k"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_masked_ids(rows: list[tuple]) -> dict[int | None, list[tuple[int, int]]]:
    """Return the expected (token ID, loss mask) pairs for each conversation."""
    distinct_turns = {
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    }
    turns = sorted(distinct_turns, key=lambda row: (row[1] is not None, *row[1:]))
    headers = token_ids(BYTE_TOKENIZER, [f"{role}:\n" for _, _, role, _ in turns])
    bodies = token_ids(BYTE_TOKENIZER, [text for *_, text in turns])
    conversations = defaultdict(list)
    for (conv_id, _, role, _), header, body in zip(turns, headers, bodies):
        conversations[conv_id] += [(token_id, 0) for token_id in header]
        conversations[conv_id] += [
            (token_id, int(role == "assistant")) for token_id in [*body, 1]
        ]
    return conversations


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=60), max_size=12),
    st.builds(
        SequenceLimits, st.integers(1, 40), st.integers(1, 5), st.integers(1, 20)
    ),
)
def test_packing_preserves_tokens_and_respects_limits_for_any_mask(masks, limits):
    pieces = [
        MaskedPiece(i, 0, 0, np.arange(len(m)), np.uint8(m))
        for i, m in enumerate(masks)
    ]
    packed_tokens = []
    for sequence in pack_pool(pieces, limits):
        tokens = [
            (piece.conv_id, token_id) for piece in sequence for token_id in piece.ids
        ]
        assert len(sequence) <= limits.segments and 0 < len(tokens) <= limits.tokens
        assert (
            sum(masks[conv_id][token_id] for conv_id, token_id in tokens)
            <= limits.loss_tokens
        )
        assert all(piece.start == piece.ids[0] for piece in sequence)
        packed_tokens += tokens
    assert sorted(packed_tokens) == [
        (i, token_id) for i, m in enumerate(masks) for token_id in range(len(m))
    ]


@pytest.mark.parametrize("gathered_rows", [skew.MAX_GATHERED_ROWS, 50])
def test_conversations_and_masks_round_trip_through_packing(
    spark, monkeypatch, gathered_rows
):
    monkeypatch.setattr(skew, "MAX_GATHERED_ROWS", gathered_rows)
    roles = ["user", "assistant"]
    rows = [
        (c, t, roles[t % 2], generate_text(c + t, 1 + c))
        for c in range(30)
        for t in range(c % 7)
    ]
    rows += [(99, turn, roles[turn % 2], generate_text(turn, 9)) for turn in range(300)]
    rows += [
        (None, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(1, None, None, "x"), (2, 0, "assistant", "a tie"), *rows[:9]]
    rows += [(98, 0, "assistant", generate_text(0, 20_000)), (98, 1, "user", "thanks")]
    turns_df = make_df(
        spark, rows[::-1], TURNS_SCHEMA, clashing="prompt part bytes scored"
    )
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=99)
    packed_df = pack_conversations(
        turns_df, tokenizer_path(BYTE_TOKENIZER), 1, limits, part_bytes=4000
    )
    sequences = packed_df.collect()
    chunks_by_conv = defaultdict(list)

    for _, content, mask, pieces in sequences:
        tokens, offset = list(zip(unpack_ids(content), mask, strict=True)), 0
        for piece in pieces:
            assert (piece.offset, piece.loss_tokens) == (
                offset,
                sum(mask[offset:][: piece.length]),
            )
            chunks_by_conv[piece.conv_id].append(
                (piece.part, piece.start, tokens[offset:][: piece.length])
            )
            offset += piece.length
        assert tokens[offset:] == (
            [] if offset.bit_count() == 1 else [(0, 0)] * (256 - offset)
        )
        assert len(pieces) <= 3 and sum(mask) <= 99
    actual = {
        key: [token for *_, tokens in sorted(chunks) for token in tokens]
        for key, chunks in chunks_by_conv.items()
    }
    assert actual == expected_masked_ids(rows)
    assert len({part for part, *_ in chunks_by_conv[99]}) > 3
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_input_returns_no_sequences(spark):
    assert pack_conversations(
        make_df(spark, [], TURNS_SCHEMA),
        tokenizer_path(BYTE_TOKENIZER),
        1,
        SequenceLimits(),
    ).isEmpty()


def test_job_packs_every_conversation_with_one_shuffle(spark, sample_dir):
    expected = expected_masked_ids(
        jobs.read_table(spark, sample_dir, "conversations").collect()
    )
    pieces_df = jobs.packed_conversations(spark, sample_dir)
    offsets = Counter()
    assert get_executed_plan(pieces_df).count("Exchange") == 1
    for piece in sorted(pieces_df.collect()):
        ids, mask = zip(
            *expected[piece.conv_id][offsets[piece.conv_id] :][: piece.length]
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        assert piece.mask_crc32 == zlib.crc32(bytes(mask))
        offsets[piece.conv_id] += piece.length
    assert offsets == {conv_id: len(ids) for conv_id, ids in expected.items()}


@pytest.mark.parametrize(
    "limit, load",
    [
        ("tokens", "sum(length)"),
        ("segments", "count(*)"),
        ("loss_tokens", "sum(loss_tokens)"),
    ],
)
def test_each_job_limit_is_exceeded_only_when_relaxed(spark, sample_dir, limit, load):
    turns_df = jobs.read_table(
        spark, str(Path(sample_dir).with_name("sf0.1")), "conversations"
    )

    def get_max_load(limits: SequenceLimits) -> int:
        sequences_df = pack_conversations(
            turns_df, tokenizer_path(BYTE_TOKENIZER), 1, limits
        )
        pieces_df = sequences_df.selectExpr("sequence_id", "inline(pieces)")
        loads_df = spark.sql(
            f"SELECT {load} FROM {{pieces}} GROUP BY sequence_id", pieces=pieces_df
        )
        return max(loads_df.collect())[0]

    max_allowed = getattr(jobs.CHAT_LIMITS, limit)
    relaxed_limits = jobs.CHAT_LIMITS._replace(**{limit: 4 * max_allowed})
    assert get_max_load(jobs.CHAT_LIMITS) <= max_allowed < get_max_load(relaxed_limits)
