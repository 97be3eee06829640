"""Identify rows with potentially duplicate keys without shuffling full rows.

Most records in a feed are unique. Only the rest need the aggregations and joins that deduplicate
them and resolve versions, so they are found by key alone and stored in a fixed-size Bloom filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wagebasket.operators import joins
from wagebasket.operators.rows import stack
from wagebasket.sources.scratch import materialize

# Keys that differ only in this many low bits are aggregated into one cell, with one bit per key.
_CELL_BITS = 4
_MAX_CELL_OFFSET = (1 << _CELL_BITS) - 1

# Each key sets this many bits in one word and is a candidate only if all are set. With a single
# bit, the false positive rate would grow linearly with the number of duplicate keys.
_BITS_PER_KEY = 4


class DuplicateCandidates:
    """Bloom filter of the integer keys in ``df`` that may be duplicated or appear in ``others``.

    There are no false negatives. False positives increase as the bitmap fills, but only send more
    rows through exact deduplication. Set ``reused`` to materialize the bitmap for multiple queries.
    """

    def __init__(
        self, df: DataFrame, key: str, *others: DataFrame, reused: bool = False
    ) -> None:
        key_hash = f"xxhash64(bigint({key}))"
        *bit_hashes, word_hash = (
            f"shiftright({key_hash}, {6 * i})" for i in range(_BITS_PER_KEY + 1)
        )
        bit_mask = " | ".join(
            f"shiftleft(1L, int({bit_hash} & 63))" for bit_hash in bit_hashes
        )
        self._word = expr(f"pmod({word_hash}, {joins.BITMAP_WORDS}) AS _word")
        self._is_suspect = expr(f"{key} IS NULL OR ({bit_mask}) & ~nvl(_bits, 0) = 0")
        keys_by_word = _find_candidate_duplicate_keys(df, key, others).groupBy(
            self._word
        )
        bitmap = keys_by_word.agg(expr(f"bit_or({bit_mask}) AS _bits"))
        self._bitmap = broadcast(materialize(bitmap) if reused else bitmap)
        self._rows = df

    def lone_rows(self) -> DataFrame:
        """Return the rows not matched by ``suspects``. Their keys are guaranteed to be unique."""
        return (
            self._marked(self._rows)
            .filter(~self._is_suspect)
            .select(*self._rows.columns)
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Filter the source or one of ``others`` to rows with a null or possibly duplicate key."""
        return self._marked(df).filter(self._is_suspect).select(*df.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.select("*", self._word).join(self._bitmap, "_word", "left")


def _find_candidate_duplicate_keys(
    source_df: DataFrame, key: str, others: tuple[DataFrame, ...]
) -> DataFrame:
    def encode_keys(df: DataFrame, mask_column: str) -> DataFrame:
        return df.filter(f"{key} IS NOT NULL").selectExpr(
            f"shiftright(bigint({key}), {_CELL_BITS}) AS cell",
            f"shiftleft(1, int({key} & {_MAX_CELL_OFFSET})) AS {mask_column}",
        )

    source_masks = encode_keys(source_df, "own").selectExpr("*", "0 AS other")
    cells = (
        stack(source_masks, *(encode_keys(df, "other") for df in others))
        .groupBy("cell")
        .agg(
            expr("count(own) AS n_rows"),
            expr("bit_or(own) AS present"),
            expr("bit_or(own) ^ bit_xor(own) AS paired"),
            expr("bit_or(other) AS elsewhere"),
        )
    )
    # If counting even-frequency keys twice and the rest once does not match the cell's row count,
    # any key in the cell could occur three or more times, so all are candidates.
    duplicate_mask = (
        "if(n_rows = bit_count(present) + bit_count(paired), paired, present)"
    )
    return (
        cells.selectExpr(
            "cell", f"{duplicate_mask} | (present & elsewhere) AS suspected"
        )
        .filter("suspected != 0")
        .selectExpr("*", f"explode(sequence(0, {_MAX_CELL_OFFSET})) AS place")
        .filter("getbit(suspected, place) = 1")
        .selectExpr(f"shiftleft(cell, {_CELL_BITS}) | place AS {key}")
    )
