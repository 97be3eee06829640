"""Pack examples into training sequences using vector bin packing (Panigrahy et al. 2011).

Each piece of an example consumes tokens, one segment and loss tokens, and a sequence has a limited
capacity for each. Sequences are filled one at a time. Among the pieces that fit, the packer picks
the one whose demand vector has the largest dot product with the remaining capacity, with both
normalized by the limits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from wagebasket.llm.batches import pack_binary_rows, split_batches_by_bytes
from wagebasket.llm.columns import text_or_empty
from wagebasket.llm.frames import estimate_task_count
from wagebasket.llm.tokenizing import (
    STORED_BYTES_PER_TASK,
    TextEncoder,
    broadcast_tokenizer,
)

_TEXT_BYTES_PER_BATCH = 4 << 20
_PIECE_FIELDS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
    }
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A contiguous slice of an example's token ids. The last ``loss_tokens`` contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    def split(self, tokens: int, loss_tokens: int) -> tuple[Piece, Piece]:
        """Return the longest prefix that fits the given limits, and the remainder."""
        prompt_length = self.length - self.loss_tokens
        length = min(self.length, tokens, prompt_length + loss_tokens)
        prefix_loss_tokens = max(0, length - prompt_length)
        remainder = Piece(
            self.example,
            self.start + length,
            self.length - length,
            self.loss_tokens - prefix_loss_tokens,
        )
        return Piece(self.example, self.start, length, prefix_loss_tokens), remainder


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: int | None = None,
    pad_id: int = 0,
    pool_examples: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Pack examples into rows of ``sequence_id``, ``ids`` and ``pieces``, using each token once.

    An example consists of its optional prompt tokens, which are masked from the loss, followed by
    its text tokens and ``end_id``. It is split if it exceeds the limits on its own. If
    ``max_padding`` is set, it may also be split to fill a sequence that would otherwise need more
    padding than that. ``ids`` holds little-endian unsigned 32-bit integers, padded to the token
    limit unless the token count is a power of two. A piece covers ``length`` of the ``doc_tokens``
    tokens of ``doc_id``, beginning at ``start``, and is stored at ``offset`` in the sequence. Its
    last ``loss_tokens`` tokens contribute to the loss.

    No shuffle is needed: each task packs pools of up to ``pool_examples`` adjacent rows, so the row
    order of a mix is approximately preserved. Sequence ids are unique but not consecutive. A
    retried task produces the same sequences if it reads its rows in the same order, as it does
    when reading from files.

    Null prompts and texts are treated as empty. Every row is an example, even with a null or
    duplicate id. Ties go to the earlier row. Empty input returns no sequences. Other columns are
    ignored.
    """
    if min(limits) < 1:
        raise ValueError(f"Every limit must be at least 1: {limits}")
    tokenizer = broadcast_tokenizer(examples.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer.value)
        next_id = TaskContext.get().partitionId() << 32
        for batch in split_batches_by_bytes(
            batches, ["prompt", "text"], _TEXT_BYTES_PER_BATCH
        ):
            token_ids, full_examples = encode_examples(batch, encoder, end_id)
            sequences = [
                sequence
                for start in range(0, len(full_examples), pool_examples)
                for sequence in pack_pool(
                    full_examples[start : start + pool_examples], limits, max_padding
                )
            ]
            packed_ids, pieces = _build_sequence_arrays(
                sequences, token_ids, full_examples, batch["doc_id"], limits, pad_id
            )
            sequence_ids = np.arange(next_id, next_id + len(sequences))
            yield pa.record_batch(
                [sequence_ids, packed_ids, pieces], schema=_SEQUENCE_SCHEMA
            )
            next_id += len(sequences)

    inputs = examples.select(
        col(id_column).cast("long").alias("doc_id"),
        (text_or_empty(prompt_column) if prompt_column else lit("")).alias("prompt"),
        text_or_empty(text_column).alias("text"),
    )
    coalesced = inputs.coalesce(estimate_task_count(examples, STORED_BYTES_PER_TASK))
    return coalesced.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def pack_pool(
    examples: Iterable[Piece], limits: SequenceLimits, max_padding: int | None = None
) -> Iterator[list[Piece]]:
    """Pack one pool of examples with the dot-product heuristic, yielding each sequence's pieces."""
    pieces = []
    for remainder in examples:
        while remainder.length:
            piece, remainder = remainder.split(limits.tokens, limits.loss_tokens)
            pieces.append(piece)
    demands = np.array(
        [(piece.length, 1, piece.loss_tokens) for piece in pieces], float
    ).T.copy()
    capacity = np.array(limits, float)
    pending = np.ones(len(pieces), bool)

    while pending.any():
        available, sequence = limits, []
        while available.tokens and available.segments:
            lengths, _, loss_lengths = demands
            eligible = (
                pending
                & (lengths <= available.tokens)
                & (loss_lengths <= available.loss_tokens)
            )
            if (
                max_padding is not None
                and available.tokens > max_padding
                and not eligible.any()
            ):
                eligible = pending & (
                    lengths - loss_lengths + available.loss_tokens > 0
                )
            best = ((available / capacity**2) @ demands * eligible).argmax()
            if not eligible[best]:
                break
            piece, remainder = pieces[best].split(
                available.tokens, available.loss_tokens
            )
            pieces[best], pending[best] = remainder, remainder.length > 0
            lengths[best], loss_lengths[best] = remainder.length, remainder.loss_tokens
            available = SequenceLimits(
                available.tokens - piece.length,
                available.segments - 1,
                available.loss_tokens - piece.loss_tokens,
            )
            sequence.append(piece)
        yield sequence


def encode_examples(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int
) -> tuple[np.ndarray, list[Piece]]:
    """Return the concatenated token ids of all examples, and one unsplit piece per example."""
    token_ids, text_lengths = encoder.encode(batch["text"])
    token_ids = np.insert(token_ids, np.cumsum(text_lengths), end_id)
    loss_lengths = text_lengths + 1
    prompt_lengths = np.zeros_like(loss_lengths)
    if any(batch["prompt"].to_pylist()):
        prompt_ids, prompt_lengths = encoder.encode(batch["prompt"])
        token_ids = np.insert(
            token_ids,
            np.repeat(np.cumsum(loss_lengths) - loss_lengths, prompt_lengths),
            prompt_ids,
        )
    sizes = zip((prompt_lengths + loss_lengths).tolist(), loss_lengths.tolist())
    return token_ids, [Piece(example, 0, *size) for example, size in enumerate(sizes)]


def _build_sequence_arrays(
    sequences: list[list[Piece]],
    token_ids: np.ndarray,
    full_examples: list[Piece],
    doc_ids: pa.Array,
    limits: SequenceLimits,
    pad_id: int,
) -> tuple[pa.Array, pa.Array]:
    """Build Arrow arrays of the padded token ids and piece metadata for each sequence."""
    example_offsets = np.cumsum([0, *(piece.length for piece in full_examples)])
    doc_id_list = doc_ids.to_pylist()
    packed_ids = np.full(len(sequences) * limits.tokens, pad_id, "<u4")
    total_length, lengths, piece_metadata = 0, [], []
    for sequence in sequences:
        offset, rows = 0, []
        for example, start, length, loss_tokens in sequence:
            source = example_offsets[example] + start
            target = total_length + offset
            packed_ids[target : target + length] = token_ids[source : source + length]
            doc_id = doc_id_list[example]
            doc_tokens = full_examples[example].length
            rows.append((doc_id, start, length, loss_tokens, doc_tokens, offset))
            offset += length
        lengths.append(offset if offset.bit_count() == 1 else limits.tokens)
        piece_metadata.append(rows)
        total_length += lengths[-1]
    pieces = pa.array(piece_metadata, _SEQUENCE_SCHEMA.field("pieces").type)
    return pack_binary_rows(packed_ids[:total_length], np.array(lengths)), pieces
