"""Static range asymmetric numeral system (rANS) coding of token ids (Duda 2013, Giesen 2014).

Each block is encoded by ``LANES`` interleaved 64-bit states that consume its ids round-robin and
share one stream of 32-bit words. Blocks share only the frequency table, so coding is vectorized
across all lanes of many blocks.
"""

from __future__ import annotations

import numpy as np

LANES = 32
STEPS = 1024
BLOCK_TOKENS = LANES * STEPS

_PRECISION_BITS = 20
_NUM_SLOTS = 1 << _PRECISION_BITS
_MIN_STATE = 1 << 31


def build_frequency_table(counts: np.ndarray) -> np.ndarray:
    """Normalize per-id counts to sum to ``_NUM_SLOTS``, with at least one slot per observed id."""
    is_present = counts > 0
    if is_present.sum() > _NUM_SLOTS:
        raise ValueError(f"A frequency table holds at most {_NUM_SLOTS} distinct ids")
    frequencies = is_present + counts * (_NUM_SLOTS - is_present.sum()) // counts.sum()
    frequencies[counts.argmax()] += _NUM_SLOTS - frequencies.sum()
    return frequencies


def encode_blocks(
    ids: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode ids, returning the word stream and each block's word count and final lane states."""
    # Pad the last block with a sentinel id that spans all slots, so encoding it is a no-op.
    padded_ids = np.pad(
        ids, (0, -len(ids) % BLOCK_TOKENS), constant_values=len(frequencies)
    )
    widths = np.append(frequencies, _NUM_SLOTS).astype(np.uint64)
    starts = np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64)

    ids_by_step = padded_ids.reshape(-1, STEPS, LANES).swapaxes(0, 1)
    states = np.full(ids_by_step.shape[1:], _MIN_STATE, np.uint64)
    words = np.empty(ids_by_step.shape, "<u4")
    emit_mask = np.empty(ids_by_step.shape, bool)
    for step in reversed(range(STEPS)):
        symbols = ids_by_step[step].astype(np.intp)
        width = widths[symbols]
        words[step], emit_mask[step] = states, states >= width << (63 - _PRECISION_BITS)
        quotient, remainder = np.divmod(
            states >> (emit_mask[step] * np.uint64(32)), width
        )
        states = (quotient << _PRECISION_BITS) + remainder + starts[symbols]
    return (
        words.swapaxes(0, 1)[emit_mask.swapaxes(0, 1)],
        emit_mask.sum(axis=(0, 2)),
        states,
    )


def decode_blocks(
    words: np.ndarray,
    word_counts: np.ndarray,
    states: np.ndarray,
    frequencies: np.ndarray,
) -> np.ndarray:
    """Decode consecutive blocks into ids. Values past the end of a partial block are undefined."""
    slot_to_symbol = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)
    widths = frequencies.astype(np.int64)
    starts = np.cumsum(widths) - widths
    words = np.append(words, np.uint32(0))
    last_offsets = (np.cumsum(word_counts, dtype=np.int64) - word_counts - 1)[:, None]

    states = states.astype(np.int64)
    ids = np.empty((len(states), STEPS, LANES), "<u4")
    for step in range(STEPS):
        slots = states & (_NUM_SLOTS - 1)
        ids[:, step] = symbols = slot_to_symbol[slots].astype(np.intp)
        states = widths[symbols] * (states >> _PRECISION_BITS) + slots - starts[symbols]
        read_mask = states < _MIN_STATE
        offsets = last_offsets + np.cumsum(read_mask, axis=1)
        states = np.where(
            read_mask, states << 32 | words.take(offsets, mode="clip"), states
        )
        last_offsets = offsets[:, -1:]
    return ids.ravel()
