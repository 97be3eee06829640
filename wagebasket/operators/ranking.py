"""Min/max rows, top-k and ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from wagebasket.operators.joins import attach
from wagebasket.operators.ordered import Order, running_total
from wagebasket.operators.rows import filter_not_null, stack, with_sort_key


def filter_extreme_rows(
    df: DataFrame, metric: str, largest: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Keep all rows tied for their group's minimum or maximum metric, ignoring nulls."""
    extremes = df.groupBy(*by).agg((F.max if largest else F.min)(metric).alias("_best"))
    return attach(df, extremes, by).filter(col(metric) == col("_best")).drop("_best")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default, Spark
    applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def count_above(
    probes: DataFrame,
    population: DataFrame,
    by: Sequence[str],
    value: str,
    probe_key: str,
) -> DataFrame:
    """For each probe row, count the population rows in its group with a strictly higher ``value``.

    Adds ``n_above`` and the group's population size ``n_population``, both excluding nulls.
    ``probe_key`` identifies probes within a group, which spreads tied probes across slices.

    Probes are sorted together with the population's value counts, so a running total avoids
    comparing every probe with every value.
    """
    value_counts = (
        filter_not_null(population, value)
        .groupBy(*by, value)
        .agg(expr("count(*) AS _weight"))
    )
    combined = with_sort_key(
        stack(probes.withColumn("_weight", lit(0)), value_counts), value
    )
    order = [desc("_key"), desc(value), "_weight", probe_key]
    return (
        running_total(combined, by, order, "_weight")
        .filter("_weight = 0")
        .selectExpr(
            *probes.columns, "running_total AS n_above", "group_total AS n_population"
        )
    )
