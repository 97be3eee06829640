"""Batch tokenization with a cache, so each distinct word is tokenized only once.

Byte-pair tokenizers never merge across a space or from a letter into punctuation. Texts are split
at these boundaries, the pieces are dictionary-encoded, and cached token ids are reused. This gives
the same ids as tokenizing the full texts, but is several times faster.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wagebasket.llm.batches import (
    pack_binary_rows,
    binary_array_to_buffers,
    binary_array_from_buffers,
)

# Use large partitions to amortize the cost of warming each task's token cache.
STORED_BYTES_PER_TASK = 128 << 20

_MAX_REMEMBERED_BYTES = 96 << 20
_PIECES_PER_CALL = 2048

# Byte class flags. C2, E1, E2 and E3 can start UTF-8 whitespace, so they are not _VISIBLE.
_SPACE, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_KINDS = bytes(
    _SPACE * (byte == 0x20)
    + _VISIBLE
    * (0x21 <= byte <= 0x7E or (byte >= 0xC3 and byte not in (0xE1, 0xE2, 0xE3)))
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _STOP * (chr(byte) in ".,\n")
    for byte in range(256)
)

_PROBE_TEXT = (
    "It's of the U.S., e.g.  so.\n\nIn the end\n  x,y 1.5 été \xa0 z. 世界 www.a.com "
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding. Create one instance per task.

    Falls back to tokenizing whole texts if splitting changes the token ids of a probe text.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._cuts_texts = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_texts = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Texts must be non-null."""
        data, text_offsets = binary_array_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_texts:
            flags = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
            current_flags, next_flags = flags[:-1], flags[1:]
            is_boundary[:-2] = (current_flags == _SPACE) & (next_flags & _VISIBLE > 0)
            is_boundary[1:-1] |= (current_flags & _LETTER > 0) & (
                next_flags & _STOP > 0
            )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = binary_array_to_buffers(
            self._ids_of(binary_array_from_buffers(data, piece_offsets))
        )
        return (
            ids.view("<u4"),
            np.diff(id_offsets[np.searchsorted(piece_offsets, text_offsets)]) // 4,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        # Build the hash table from the batch and probe it with the cached pieces. This bounds the
        # table by the batch size and avoids copying the cache.
        encoded = pieces.dictionary_encode()
        positions = pc.index_in(self._pieces, value_set=encoded.dictionary)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        cached_ids = self._ids.filter(positions.is_valid()).chunks
        new_ids = [self._learn(encoded.dictionary.take(misses))] if len(misses) else []
        piece_ids = pa.chunked_array(
            cached_ids + new_ids, pa.large_binary()
        ).combine_chunks()
        return piece_ids.take(np.argsort(np.concatenate([hits, misses]))).take(
            encoded.indices
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        batch_starts = range(0, len(pieces), _PIECES_PER_CALL)
        ids = pa.concat_arrays(
            [
                self._tokenize(pieces.slice(start, _PIECES_PER_CALL))
                for start in batch_starts
            ]
        )
        self._pieces = pa.chunked_array([*self._pieces.chunks, pieces])
        self._ids = pa.chunked_array([*self._ids.chunks, ids])
        if self._pieces.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        return ids

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return pack_binary_rows(ids.values.to_numpy(), np.diff(ids.offsets)).cast(
            pa.large_binary()
        )

    def _forget(self) -> None:
        self._pieces = self._ids = pa.chunked_array([], pa.large_binary())
