"""Byte-level BPE encoding and decoding using Spark higher-order functions.

Each word starts as one token per byte. An ``aggregate`` expression looks up every adjacent pair in
a literal rank map, merges all occurrences of the lowest-ranked pair, and repeats until none apply.

Words that occur more than once in the corpus are encoded once and broadcast as a lookup table,
which each task applies to its texts in Arrow batches. The remaining words are encoded inline, so
texts never have to be exploded and reassembled through a shuffle.
"""

from __future__ import annotations

import base64
import itertools
import json
import sys
import unicodedata
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_repeat,
    arrow_udf,
    col,
    concat,
    crc32,
    decode,
    explode,
    flatten,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from wagebasket.llm.columns import bind, text_or_empty
from wagebasket.llm.frames import unique_column_name, with_struct_fields
from wagebasket.sources.scratch import materialize

# Standard pre-tokenization pattern for byte-level BPE. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size limit for the broadcast lookup table of pre-encoded words and their token ids.
MAX_TABLE_BYTES = 48 << 20

# Spark map lookups are linear scans, so a large map is hash-bucketed into an array of small maps.
_MERGES_PER_MAP = 2

# During merging, a token is stored as code point _FIRST_CODE + id, which is four bytes in UTF-8.
_FIRST_CODE = 0x10000
_CODE_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary of token bytes. A token's index is both its id and its merge rank."""

    pieces: tuple[bytes, ...]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"The ranks in {path} must run from 0 without a gap")
        return cls(tuple(by_rank[rank] for rank in range(len(by_rank))))

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from token bytes to token id."""
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Mapping from id pair to merged id. Raises ValueError for an invalid BPE vocabulary."""
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        return {
            self._halves(piece): rank
            for piece, rank in self.ranks.items()
            if len(piece) > 1
        }

    def _halves(self, piece: bytes) -> tuple[int, int]:
        """Return the pair of ids that merges into ``piece`` by replaying lower-ranked merges."""
        rank = self.ranks[piece]
        parts = [bytes([byte]) for byte in piece]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, rank)
                for left, right in itertools.pairwise(parts)
            ]
            if min(ranks) >= rank:
                raise ValueError(
                    f"The token {piece!r} is no merge of two earlier tokens"
                )
            idx = ranks.index(min(ranks))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    table_bytes: int = MAX_TABLE_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``ids``, the token ids of each ``pattern`` match in order, without special tokens.

    The most frequent repeated words are pre-encoded in a lookup table of up to ``table_bytes``.
    The table size affects performance only, not the result.

    Null or empty text yields an empty array. There is no limit on text or word length. Rows are
    encoded independently, so duplicates get the same ids and empty input yields no rows. An
    existing ``ids`` column is replaced; all other columns are preserved.
    """
    if not 0 <= table_bytes <= MAX_TABLE_BYTES:
        raise ValueError(f"table_bytes must be from 0 to {MAX_TABLE_BYTES}")
    words = regexp_extract_all(
        text_or_empty(text_column), lit(_to_java_pattern(pattern)), 0
    )
    counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    repeated_words = counts.filter("count > 1").selectExpr(
        "word", "int(8 * ln(count)) AS grade"
    )
    size = octet_length("word") + 8
    # Skip encoding words that would not fit in the lookup table even without their ids.
    candidates = _select_most_frequent(repeated_words, size, table_bytes).repartition(
        "word"
    )
    word_ids = candidates.withColumn("ids", apply_bpe_merges(col("word"), vocabulary))
    lookup = _select_most_frequent(
        word_ids, size + 4 * F.size("ids"), table_bytes
    ).select("word", "ids")
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        lookup.toArrow().combine_chunks()
    )

    @arrow_udf("stretches array<array<int>>, unknown array<string>")
    def lookup_word_ids(texts: pa.Array) -> pa.Array:
        return _encode_known_words(texts, lookup_bc.value)

    def append_word_ids(ids: Column, word: Column) -> Column:
        return when(word.isNull(), ids).otherwise(
            concat(ids, apply_bpe_merges(word, vocabulary))
        )

    temp_col = unique_column_name(docs)
    ids = flatten(
        zip_with(f"{temp_col}.stretches", f"{temp_col}.unknown", append_word_ids)
    )
    encoded = with_struct_fields(
        docs.withColumn(temp_col, lookup_word_ids(words)), struct(ids.alias("ids"))
    )
    return encoded.drop(temp_col)


def apply_bpe_merges(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a single word as token ids. The word must not be empty.

    The accumulator holds the word's tokens as binary and the next merge, stored as the new token
    followed by the pair it replaces. The minimum merge is therefore the lowest-ranked one. Each
    rank is applied at most once, which keeps runtime linear in length even for very long words.
    """
    merges = {
        _ids_to_chars(*pair): _ids_to_chars(rank, *pair)
        for pair, rank in vocabulary.merges.items()
    }

    def make_state(tokens: Column, next_merge: Column) -> Column:
        return struct(tokens.alias("tokens"), next_merge.alias("due"))

    def with_next_merge(tokens: Column) -> Column:
        starts = sequence(lit(1), length(tokens), lit(_CODE_BYTES))
        width = lit(2 * _CODE_BYTES)
        pairs = transform(starts, lambda pos: substr(tokens, pos, width).cast("string"))
        return make_state(
            tokens, array_min(transform(pairs, lambda pair: _map_lookup(merges, pair)))
        )

    def merge(acc: Column, _: Column) -> Column:
        tokens = acc["tokens"].cast("string")
        next_merge = acc["due"]
        merged = replace(
            tokens, substring(next_merge, 2, 2), substring(next_merge, 1, 1)
        ).cast("binary")
        return when(next_merge.isNull(), acc).otherwise(bind(merged, with_next_merge))

    byte_codes = _array_literal(
        [_ids_to_chars(vocabulary.ranks[bytes([n])]) for n in range(256)], "string"
    )
    word_bytes = split(decode(word.cast("binary"), "ISO-8859-1"), "")
    initial = array_join(
        transform(word_bytes, lambda byte: byte_codes[F.ascii(byte)]), ""
    )
    steps = array_repeat(lit(0), octet_length(word))
    tokens = aggregate(steps, make_state(initial.cast("binary"), lit("")), merge)[
        "tokens"
    ]
    return transform(
        split(tokens.cast("string"), ""), lambda code: F.ascii(code) - _FIRST_CODE
    )


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, which may end partway through a character.

    An empty array yields empty bytes and null yields null. Null or unknown ids decode to U+FFFD.
    """
    return _concat_pieces(ids, vocabulary.pieces)


def pack_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Serialize ids from this vocabulary as little-endian unsigned 32-bit integers."""
    return _concat_pieces(
        ids, [n.to_bytes(4, "little") for n in range(len(vocabulary.pieces))]
    )


def _concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate each id's bytes. ``array_join`` requires strings, but the casts are lossless."""
    lookup = _array_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "binary"
    )
    token_pieces = transform(
        ids, lambda token: get(lookup.cast("array<string>"), token)
    )
    return array_join(token_pieces, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def _select_most_frequent(words: DataFrame, size: Column, max_bytes: int) -> DataFrame:
    """Return the words in the highest frequency buckets that together fit in ``max_bytes``."""
    materialized = materialize(words)
    histogram = sorted(
        materialized.groupBy("grade").agg(F.sum(size)).collect(), reverse=True
    )
    totals = itertools.accumulate(size for _, size in histogram)
    top_buckets = [
        bucket for (bucket, _), total in zip(histogram, totals) if total <= max_bytes
    ]
    return materialized.filter(col("grade").isin(top_buckets))


def _encode_known_words(texts: pa.ListArray, lookup: pa.Table) -> pa.StructArray:
    """Return each text's lookup misses (``unknown``) and the ids around them (``stretches``)."""
    words = texts.flatten()
    indices = pc.index_in(words, lookup["word"])
    unknown = np.flatnonzero(indices.is_null().to_numpy(zero_copy_only=False))
    ids = lookup["ids"].take(indices).combine_chunks()
    text_offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
    unknown_offsets = np.searchsorted(unknown, text_offsets)
    split_points = np.sort(np.concatenate([text_offsets, unknown]))
    segments = pa.ListArray.from_arrays(
        ids.offsets.to_numpy()[split_points], ids.values
    )
    fields = {
        "stretches": pa.ListArray.from_arrays(
            unknown_offsets + range(len(texts) + 1), segments
        ),
        "unknown": pa.ListArray.from_arrays(unknown_offsets, words.take(unknown)),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _map_lookup(entries: Mapping[str, str], key: Column) -> Column:
    maps = [{} for _ in range(len(entries) // _MERGES_PER_MAP + 1)]
    for entry_key, value in entries.items():
        maps[zlib.crc32(entry_key.encode()) % len(maps)][entry_key] = value
    return try_element_at(
        _array_literal(maps, "map<string, string>")[_hash_slot(key, len(maps))], key
    )


def _hash_slot(key: Column, n_slots: int) -> Column:
    return (crc32(key.cast("binary")) % n_slots).cast("int")


def _array_literal(items: list, element_type: str) -> Column:
    """Build an array from one constant-folded JSON literal, avoiding a JVM call per item."""
    return from_json(
        lit(json.dumps(items, ensure_ascii=False)), f"array<{element_type}>"
    )


def _ids_to_chars(*ids: int) -> str:
    return "".join(chr(_FIRST_CODE + token) for token in ids)


def _to_java_pattern(pattern: str) -> str:
    """Adapt a regex to match Unicode whitespace, plus letters and numbers newer than the JVM."""
    for category in "LN":
        char_class = rf"\p{{{category}}}"
        pattern = pattern.replace(
            char_class,
            rf"[{char_class}[\p{{Cn}}&&[{_unicode_category_ranges(category)}]]]",
        )
    return f"(?U){pattern}"


@cache
def _unicode_category_ranges(category: str) -> str:
    matches = [
        unicodedata.category(chr(code))[0] == category for code in range(sys.maxunicode)
    ]
    boundaries = [
        code for code in range(1, len(matches)) if matches[code] != matches[code - 1]
    ]
    return "".join(
        rf"\x{{{a:x}}}-\x{{{b - 1:x}}}" for a, b in itertools.batched(boundaries, 2)
    )
