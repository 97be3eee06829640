"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    xxhash64,
    zip_with,
)

# In Java regexes, whitespace is the space character plus tab through carriage return.
WORD_PATTERN = r"\S+"

# Log-likelihoods are summed as integer micro-nats, so totals do not depend on summation order.
MICRO = 1_000_000


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(F.array(value), lambda x: func(x))[0]


def constant_array(numbers: Iterable[int]) -> Column:
    """Build an integer array from a single literal, avoiding a JVM call per element."""
    return split(lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def zip_with_lead(
    items: Column, offset: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each element and the one ``offset`` positions ahead (null past the end)."""

    def zip_shifted(array: Column) -> Column:
        return zip_with(
            array, F.slice(array, offset + 1, size(array)), lambda a, b: func(a, b)
        )

    return bind(items, zip_shifted)


def array_sum(numbers: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, power: Column) -> Column:
        offset = call_function("shiftleft", lit(1), power)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(powers, array, add_shifted)

    return bind(numbers, scan)


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
