"""Approximate distinct counts with subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, hll_union_agg, xxhash64

# 2 ** 15 registers give a standard error of about 0.6 percent.
REGISTER_BITS = 15


def approx_distinct_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct_columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute ``n_rows`` and approximate distinct counts over a cube of non-null dimensions.

    ``distinct_columns`` maps each output name to the columns whose distinct values it counts. Rows
    are aggregated into HyperLogLog sketches once; subtotals, which have null dimensions, merge them.
    """
    sketches = df.groupBy(*dimensions).agg(
        expr("count(*) AS n_rows"),
        *(
            hll_sketch_agg(xxhash64(*columns), REGISTER_BITS).alias(name)
            for name, columns in distinct_columns.items()
        ),
    )
    merged = sketches.cube(*dimensions).agg(
        expr("sum(n_rows) AS n_rows"),
        *(hll_union_agg(name).alias(name) for name in distinct_columns),
    )
    # An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the values.
    estimates = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in distinct_columns
    )
    return merged.filter("n_rows > 0").selectExpr(*dimensions, "n_rows", *estimates)
