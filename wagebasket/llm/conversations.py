"""Conversation packing with the dot-product heuristic, computing loss only on selected roles.

Prompts and responses alternate, so loss tokens are not just a suffix of each example. Each piece
carries a mask instead, and each packed sequence includes the loss mask needed for training.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wagebasket.llm.columns import text_or_empty
from wagebasket.llm.packing import SequenceLimits, encode_examples, pack_pool
from wagebasket.llm.tokenizing import TextEncoder, broadcast_tokenizer
from wagebasket.operators.ordered import running_total
from wagebasket.operators.skew import apply_with_skew_handling

_MAX_POOL_BYTES = 4 << 20
_MAX_POOL_PARTS = 4096
_TURN_ORDER = ["turn", "prompt", "text"]
_PIECE_FIELDS = ("conv_id", "part", "start", "length", "loss_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
    }
)


class MaskedPiece(NamedTuple):
    """Token ids of a conversation part from offset ``start``. ``mask`` is 1 for loss tokens."""

    conv_id: int | None
    part: int
    start: int
    ids: np.ndarray
    mask: np.ndarray

    @property
    def length(self) -> int:
        return len(self.ids)

    @property
    def loss_tokens(self) -> int:
        return int(np.count_nonzero(self.mask))

    def split(self, tokens: int, loss_tokens: int) -> tuple[MaskedPiece, MaskedPiece]:
        """Split into the longest prefix within both token limits and the remainder."""
        idx = int(np.searchsorted(np.cumsum(self.mask[:tokens]), loss_tokens, "right"))
        remainder = self._replace(
            start=self.start + idx, ids=self.ids[idx:], mask=self.mask[idx:]
        )
        return self._replace(ids=self.ids[:idx], mask=self.mask[:idx]), remainder


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    scored_roles: Sequence[str] = ("assistant",),
    pad_id: int = 0,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Pack conversations into rows of ``sequence_id``, ``ids``, ``loss_mask`` and ``pieces``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn is encoded as its role
    with a colon and newline, followed by its text and ``end_id``. Only the text and ``end_id``
    contribute to the loss, and only for ``scored_roles``. Every token is packed exactly once.
    ``ids`` uses the ``pack_examples`` format; ``loss_mask`` has one byte per token, 0 for padding.

    A conversation is split only if it exceeds ``limits`` or ``part_bytes`` on its own, so no task
    collects more of it than ``part_bytes`` plus one turn. Each piece covers ``length`` tokens of a
    ``part`` beginning at ``start``, and is located at ``offset`` in the sequence.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers
    sort first, with ties broken by role and text. Rows are deduplicated, and those with a null
    ``conv_id`` form one conversation. Empty input yields no sequences. Other columns are ignored.
    """
    if min(*limits, part_bytes) < 1:
        raise ValueError(
            f"Every limit must be at least 1: {limits}, part_bytes={part_bytes}"
        )
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)

    def group_into_parts(df: DataFrame, colocated: bool) -> DataFrame:
        with_size = df.distinct().withColumn(
            "bytes", expr("octet_length(prompt || text)")
        )
        return (
            running_total(with_size, ["conv_id"], _TURN_ORDER, "bytes", colocated)
            .groupBy(
                "conv_id",
                expr(f"(running_total - bytes) DIV {part_bytes}").alias("part"),
            )
            .agg(
                F.sum("bytes").alias("bytes"),
                sort_array(collect_list(struct(*_TURN_ORDER, "scored"))).alias("turns"),
            )
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer.value)
        seq_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for pool in _iter_pools(batches):
            sequences = pack_pool(_encode_parts(pool, encoder, end_id), limits)
            rows = [
                _build_sequence(next(seq_ids), pieces, limits, pad_id)
                for pieces in sequences
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    normalized = turns.select(
        col("conv_id").cast("long"),
        "turn",
        concat(text_or_empty("role"), lit(":\n")).alias("prompt"),
        text_or_empty("text").alias("text"),
        text_or_empty("role").isin(*scored_roles).alias("scored"),
    )
    parts = apply_with_skew_handling(
        normalized, ["conv_id"], group_into_parts
    ).sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def _iter_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield consecutive parts in pools capped by count and bytes (bytes may overrun by one part)."""
    for remaining in batches:
        while len(remaining):
            cumulative_bytes = np.cumsum(
                remaining["bytes"][:_MAX_POOL_PARTS].to_numpy()
            )
            count = min(
                len(cumulative_bytes),
                int(np.searchsorted(cumulative_bytes, _MAX_POOL_BYTES)) + 1,
            )
            yield remaining.slice(0, count)
            remaining = remaining.slice(count)


def _encode_parts(
    parts: pa.RecordBatch, encoder: TextEncoder, end_id: int
) -> list[MaskedPiece]:
    turns = pa.RecordBatch.from_struct_array(parts["turns"].flatten())
    ids, encoded_turns = encode_examples(turns, encoder, end_id)
    lengths, text_lengths = np.array(
        [(turn.length, turn.loss_tokens) for turn in encoded_turns]
    ).T
    loss_lengths = text_lengths * turns["scored"].to_numpy(zero_copy_only=False)
    run_lengths = np.column_stack([lengths - loss_lengths, loss_lengths]).ravel()
    mask = np.repeat(np.tile(np.uint8([0, 1]), len(turns)), run_lengths)

    ends = np.cumsum(lengths)[np.cumsum(pc.list_value_length(parts["turns"])) - 1]
    part_keys = zip(parts["conv_id"].to_pylist(), parts["part"].to_pylist())
    contents = zip(np.split(ids, ends), np.split(mask, ends))
    return [MaskedPiece(*key, 0, *content) for key, content in zip(part_keys, contents)]


def _build_sequence(
    seq_id: int, pieces: list[MaskedPiece], limits: SequenceLimits, pad_id: int
) -> dict:
    *offsets, n_tokens = itertools.accumulate(
        (piece.length for piece in pieces), initial=0
    )
    padding = 0 if n_tokens.bit_count() == 1 else limits.tokens - n_tokens
    ids = np.concatenate([*(piece.ids for piece in pieces), np.full(padding, pad_id)])
    return {
        "sequence_id": seq_id,
        "ids": ids.astype("<u4").tobytes(),
        "loss_mask": b"".join(piece.mask.tobytes() for piece in pieces)
        + bytes(padding),
        "pieces": [
            (
                piece.conv_id,
                piece.part,
                piece.start,
                piece.length,
                piece.loss_tokens,
                offset,
            )
            for piece, offset in zip(pieces, offsets)
        ],
    }
