"""Deterministic seeded sampling, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    expr,
    lag,
    lit,
    pandas_udf,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from wagebasket.operators.joins import attach, join_yearly
from wagebasket.operators.ranking import top_k_per_group
from wagebasket.operators.series import prepartitioned_window
from wagebasket.operators.skew import apply_with_skew_handling
from wagebasket.operators.solvers import compute_bootstrap_sums
from wagebasket.sources.scratch import materialize

SHARD_ROWS = 20_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_id: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all of a smaller one, and add ``stratum_size``.

    Rows with the same ID are duplicates and count once. The IDs with the lowest seeded hashes are
    selected, which gives a uniform sample.
    """

    def sample_strata(subset_df: DataFrame, prepartitioned: bool) -> DataFrame:
        hashed = subset_df.withColumn("_lot", xxhash64(lit(seed), row_id))
        order = ["_lot", row_id]
        if not prepartitioned:
            stratum_sizes = (
                hashed.distinct().groupBy(*strata).agg(expr("count(*) AS stratum_size"))
            )
            return attach(
                top_k_per_group(hashed.distinct(), strata, order, sample_size),
                stratum_sizes,
                strata,
            )
        stratum_window = prepartitioned_window(strata)
        ordered_window = stratum_window.orderBy(*order)
        ranked = hashed.withColumns(
            {
                "place": dense_rank().over(ordered_window),
                "_before": lag(row_id).over(ordered_window),
            }
        ).withColumn("stratum_size", F.max("place").over(stratum_window).cast("long"))
        sampled = ranked.where(
            f"place <= {sample_size:d} AND _before IS DISTINCT FROM {row_id}"
        )
        return sampled.drop("_before")

    return apply_with_skew_handling(df, strata, sample_strata).select(
        *df.columns, "stratum_size"
    )


def bootstrap_yearly_means(
    df: DataFrame,
    row_id: str,
    value: str,
    n_resamples: int,
    seed: int,
    year: str = "year_id",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Resample each calendar year with replacement and return the ``mean`` of each ``resample``.

    Each year is hashed into shards of about ``shard_rows`` rows, so no task needs the whole year.
    Each resample's draws are allocated to shards by a multinomial distribution, which makes this
    equivalent to the standard bootstrap at any size.
    """

    @pandas_udf("array<double>")
    def resample_shards(
        values: pd.Series,
        shard_indices: pd.Series,
        shard_sizes: pd.Series,
        seeds: pd.Series,
    ) -> pd.Series:
        shards = zip(values, shard_indices, shard_sizes, seeds)
        return pd.Series(
            [
                compute_bootstrap_sums(*shard, n_resamples, seed)
                for *shard, seed in shards
            ]
        )

    shard_counts = df.groupBy(year).agg(
        expr(f"ceil(count(*) / {shard_rows:d}) AS _shards")
    )
    shard_id = pmod(xxhash64(lit(seed), row_id), "_shards").alias("_shard")
    shard_values = materialize(
        join_yearly(df, shard_counts, year)
        .groupBy(year, shard_id)
        .agg(sort_array(collect_list(col(value).cast("double"))).alias("_values"))
    )
    layout = expr(
        "sort_array(collect_list(struct(_shard, size(_values) AS size))) AS _layout"
    )
    # Resampling is CPU-heavy on little data, so AQE must not coalesce these partitions by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_layout = join_yearly(
        shard_values, shard_values.groupBy(year).agg(layout), year
    )
    shards = with_layout.repartition(n_partitions, year, "_shard")
    shard_index = expr("array_position(_layout._shard, _shard) - 1")
    resample_sums = resample_shards(
        "_values", shard_index, "_layout.size", xxhash64(lit(seed), year)
    )
    shard_sums = shards.select(
        year, size("_values").alias("_size"), resample_sums.alias("_sums")
    )
    # Sum as decimals so the result does not depend on shard order.
    return (
        shard_sums.selectExpr(
            year, "_size", "posexplode_outer(_sums) AS (resample, _sum)"
        )
        .groupBy(year, "resample")
        .agg(expr("double(sum(CAST(_sum AS DECIMAL(38, 12)))) / sum(_size) AS mean"))
    )
