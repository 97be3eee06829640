"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode, lit, pmod, xxhash64

from wagebasket.operators import joins
from wagebasket.operators.ordered import running_total
from wagebasket.sources.scratch import materialize_with_metric

_UNKNOWN_BYTES = 1 << 62
_NUM_SALTS = 4096


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size allows.

    Otherwise it is shuffled directly from its files with no intervening aggregate, which lets
    adaptive query execution split skewed partitions on the other side.
    """
    materialized, size = materialize_with_metric(df, joins.table_bytes(df))
    return (
        broadcast(materialized) if size <= joins.MAX_BROADCAST_BYTES else materialized
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join a potentially skewed ``df`` to a ``lookup`` with one row per join key.

    The lookup is broadcast if its measured size allows. Otherwise rows are salted by hashing
    ``salt_cols``, each key is looked up once per salt, and ``df`` is read twice.
    """
    materialized, size = materialize_with_metric(lookup, joins.table_bytes(lookup))
    if size <= joins.MAX_BROADCAST_BYTES:
        return df.join(broadcast(materialized), list(keys))
    salt = max(unique_column_name(df), unique_column_name(lookup))
    salted = df.withColumn(salt, pmod(xxhash64(*salt_cols), lit(_NUM_SALTS)))
    salted_lookup = salted.select(*keys, salt).distinct().join(materialized, list(keys))
    return salted.join(salted_lookup, [*keys, salt]).drop(salt)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns. Filtering on them does not re-evaluate the struct."""
    temp_col = unique_column_name(df)
    with_struct = df.withColumn(temp_col, explode(array(fields)))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def join_lookup_columns(
    df: DataFrame, lookup: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Add the non-key columns of ``lookup``. ``keys`` maps its join keys to ``df`` expressions."""
    key_aliases = {name: unique_column_name(df) + name for name in keys}
    value_cols = [name for name in lookup.columns if name not in keys]
    keyed = df.withColumns({key_aliases[name]: key for name, key in keys.items()}).drop(
        *value_cols
    )
    keyed_lookup = materialize_lookup(lookup.withColumnsRenamed(key_aliases))
    return keyed.join(keyed_lookup, list(key_aliases.values()), how).drop(
        *key_aliases.values()
    )


def with_global_running_total(
    df: DataFrame, order: Sequence[str | Column], weight: str
) -> DataFrame:
    """Add a global ``running_total`` of ``weight`` without moving all rows to one partition."""
    totals = running_total(df.withColumn("_all", lit(0)), ["_all"], order, weight)
    return totals.drop("_all", "group_total")


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count from stored input size, rounded up to a multiple of the core count."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if size >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(size / bytes_per_task / cores))


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))
