"""Join operators. Tables are broadcast only when their size is measured or bounded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    struct,
    try_add,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from wagebasket.functions.text import quoted
from wagebasket.operators import skew
from wagebasket.operators.key_ranges import compute_covering_ranges, in_ranges
from wagebasket.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
MAX_PUSHDOWN_VALUES = 256
BITMAP_WORDS = 1 << 21
MAX_SALTS = 100_000
STREAM_SALTS = 32

# True for the year of any valid date.
VALID_YEAR_RANGE_SQL = "BETWEEN -9999 AND 9999"

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's broadcast size in bytes."""
    field_sizes = (
        _estimate_value_bytes(col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    return coalesce(F.sum(sum(field_sizes, lit(_ROW_OVERHEAD_BYTES))), lit(0))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            2 * slot_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            3 * slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(array_bytes, slot_bytes)
    return slot_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the table and return whether it fits within ``MAX_BROADCAST_BYTES``."""
    return df.select(table_bytes(df)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it; otherwise return ``df`` unchanged.

    Adaptive query execution (AQE) detects a small side only after shuffling the large one.
    """
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    reused: bool = False,
) -> DataFrame:
    """Join a possibly skewed table or stream to a lookup table with an ``inner`` or ``left`` join.

    A small lookup is broadcast; a large one uses a salted join. If the result is ``reused``,
    the salted join is materialized so that its shuffle runs only once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is inner or left, not {how}")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), on, how)
    joined = _salted_join(facts, lookup, on, how)
    return materialize(joined) if reused else joined


def _salted_join(facts: DataFrame, lookup: DataFrame, on: str, how: str) -> DataFrame:
    """Join with skewed keys salted. A stream cannot be counted, so all its keys are salted."""
    skewed_keys = None if facts.isStreaming else skew.find_skewed_keys(facts, on)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if skewed_keys is None:
            return df.withColumn(
                "_salts", lit(STREAM_SALTS if facts.isStreaming else 1)
            )
        with_key_counts = df.join(
            skewed_keys, col(on).eqNullSafe(col("_heavy")), "left"
        )
        # Several salts may hash to the same task, so size each at 1/8 of the per-task row limit.
        salt_count = expr(
            f"least(nvl(ceil(8 * _rows / {skew.MAX_GATHERED_ROWS}), 1), {MAX_SALTS})"
        )
        return with_key_counts.withColumn("_salts", salt_count).drop(
            *skewed_keys.columns
        )

    # This salt is stable on retry (unlike a random number) and spreads duplicates (unlike a hash).
    salted_facts = with_salt_count(facts).withColumn(
        "_salt", expr("spark_partition_id() % _salts")
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return salted_facts.join(replicated_lookup, [on, "_salt"], how).drop(
        "_salt", "_salts"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Filter a very large table to the rows whose ``on`` key appears in ``keys_df``.

    Small key sets are pushed down to the scan, so Parquet skips non-matching pages of a sorted
    table. Larger sets of integer keys are pushed down as covering ranges.
    If the key set is too large to broadcast, a fixed-size bitmap of key hashes is broadcast as a
    Bloom filter, which drops most non-matching rows before the shuffle for the exact join.
    """
    if df.isEmpty():
        return df
    values = keys_df.select(on)
    size_bytes, n_values = values.select(table_bytes(values), count("*")).first()
    if size_bytes <= MAX_BROADCAST_BYTES and n_values <= MAX_PUSHDOWN_VALUES:
        return df.filter(_equals_any(on, [value for (value,) in values.collect()]))
    if all(
        isinstance(side.schema[0].dataType, IntegralType)
        for side in (df.select(on), values)
    ):
        df = df.filter(in_ranges(col(on), compute_covering_ranges(values, on)))
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(values), on, "left_semi")
    word_index = expr(f"pmod(shiftright(xxhash64({on}), 6), {BITMAP_WORDS}) AS _word")
    bit_mask = f"shiftleft(1L, int(xxhash64({on}) & 63))"
    cast_keys = values.to(df.select(on).schema)
    bitmap = cast_keys.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS _bits"))
    candidates = (
        df.select("*", word_index)
        .join(broadcast(bitmap), "_word")
        .filter(f"_bits & {bit_mask} != 0")
    )
    # A semi join would be pushed below the bitmap filter and shuffle the entire table.
    return candidates.join(values.distinct(), on).select(*df.columns)


def _equals_any(column: str, values: Sequence) -> Column:
    """Build an OR of equalities. Parquet skips pages by each, but for ``IN`` only by min/max."""
    if len(values) <= 1:
        return col(column) == values[0] if values else lit(False)
    return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])


def attach(df: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join a summary with one row per group onto ``df``, using null-safe key equality."""
    summary_columns = [column for column in summary.columns if column not in by]
    if not by:
        global_summary = summary.select(struct(*summary_columns)).scalar()
        return df.withColumn("_summary", global_summary).select(
            *df.columns, "_summary.*"
        )
    renamed = summary.withColumnsRenamed({key: f"_by_{key}" for key in by})
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted('_by_' + key)}" for key in by
    )
    return df.join(renamed, expr(join_condition), "left").select(
        *df.columns, *summary_columns
    )


def join_endpoints(first: DataFrame, last: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, prefixing the non-key columns with ``first_`` and ``last_``."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(
            *(name if name in keys else prefix + name for name in df.columns)
        )

    return prefix_columns(first, "first_").join(
        prefix_columns(last, "last_"), list(keys)
    )


def get_distinct_years(df: DataFrame, year: str = "year_id") -> DataFrame:
    """Return the distinct non-null years in a table."""
    return df.select(year).dropna().distinct()


def join_yearly(
    df: DataFrame, yearly: DataFrame, year: str = "year_id", how: str = "inner"
) -> DataFrame:
    """Join aggregated rows to a table with one row per year.

    AQE broadcasts the yearly table once its size is known. To avoid shuffling unaggregated rows
    before that point, pass the yearly table through ``broadcast_if_small`` first.
    """
    return df.join(yearly, year, how)


def filter_common_years(
    df: DataFrame, other: DataFrame, year: str = "year_id"
) -> DataFrame:
    """Keep rows whose calendar year also appears in ``other``.

    A semi join would be pushed below any aggregation in ``df``, which would then have to wait for
    the scan of ``other``. An inner join on distinct years lets the two run in parallel.
    """
    return join_yearly(df, get_distinct_years(other, year), year)


def prune_to_years_of(
    df: DataFrame, other: DataFrame, year: str = "year_id"
) -> DataFrame:
    """Filter like ``filter_common_years``, pruning partitions of a table partitioned by ``year``.

    Dynamic partition pruning needs a join side that is both filtered and broadcast. The year range
    filter also bounds the broadcast size.
    """
    years = get_distinct_years(other, year).filter(
        f"{quoted(year)} {VALID_YEAR_RANGE_SQL}"
    )
    return df.join(broadcast(years), year, "left_semi")


def align_years(series: Sequence[DataFrame], year: str = "year_id") -> DataFrame:
    """Inner join yearly series, keeping only the years present in all of them."""
    return reduce(lambda left, right: join_yearly(left, right, year), series)


def join_lagged(
    leading: DataFrame, yearly: DataFrame, lags: Sequence[int], year: str = "year_id"
) -> DataFrame:
    """Join each year of ``yearly`` to the rows of ``leading`` from ``lag_years`` earlier."""
    return join_yearly(shift_years(leading, lags, year), yearly, year)


def shift_years(df: DataFrame, lags: Sequence[int], year: str = "year_id") -> DataFrame:
    """Replicate each row once per lag and shift its year forward by ``lag_years``."""
    exploded = df.withColumn("lag_years", explode(lit(list(lags))))
    return exploded.withColumn(year, try_add(year, "lag_years"))
