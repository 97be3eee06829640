"""Row filtering, null padding, unions and sorting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wagebasket.functions.arithmetic import compare_ratio
from wagebasket.functions.text import quoted, starts_with


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return df.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def filter_codes(df: DataFrame, codes: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column in ``codes`` equals its given code."""
    for column, code in codes.items():
        df = df.filter(col(column) == code)
    return df


def filter_prefix(
    df: DataFrame, column: str, prefixes: Iterable[str], insensitive: bool = False
) -> DataFrame:
    """Keep rows where ``column`` has any given prefix; ``insensitive`` ignores case and accents."""
    return df.filter(starts_with(column, prefixes, insensitive))


def filter_ratio(
    df: DataFrame, current: str, previous: str, threshold: float = 1
) -> DataFrame:
    """Keep rows whose unrounded ``current / previous`` is strictly above ``threshold``."""
    return df.filter(compare_ratio(current, previous, threshold) > 0)


def null_pad(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing ones with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        )
    )


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Union with ``stack``, adding a leading ``label`` column that identifies each row's source."""
    return stack(*(df.select(lit(key).alias(label), "*") for key, df in dfs.items()))


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union with ``stack`` and remove duplicate rows."""
    return stack(*dfs).distinct()


def with_sort_key(df: DataFrame, amount: str) -> DataFrame:
    """Add ``_key``, the amount cast to double, to use as a sort key ahead of the amount itself.

    Spark sorts on an eight-byte prefix, which for a wide decimal holds only its leading zeros.
    """
    return df.selectExpr("*", f"double({amount}) AS _key")


def sort_by_amount(df: DataFrame, amount: str, *tiebreakers: str) -> DataFrame:
    """Sort by ``amount`` ascending, nulls first, then by the ``tiebreakers`` columns."""
    return with_sort_key(df, amount).orderBy("_key", amount, *tiebreakers).drop("_key")
