"""Year fixed effects for an unbalanced panel."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wagebasket.operators.series import collect_histories
from wagebasket.operators.solvers import (
    solve_with_fixed_baseline,
    build_year_normal_equations,
)


def fit_year_effects(
    df: DataFrame, keys: Sequence[str], value: str, year: str = "year_id"
) -> DataFrame:
    """Fit a two-way (series and year) fixed effects model of ``value`` by least squares.

    Returns ``n_series`` and ``effect`` for each year. The earliest year is the baseline, with
    effect 0. Years not connected to it through a chain of shared series get no estimate.

    Demeaning each series eliminates its fixed effect, leaving one normal equation per year
    regardless of the number of series. Each task computes partial terms, Spark sums them, and
    only the year-by-year system is solved in a single task. No iteration is needed.
    """

    def compute_partial_terms(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            years, n_series, overlap, demeaned = build_year_normal_equations(
                list(batch.years), list(batch.levels)
            )
            row, column = np.nonzero(overlap)
            yield pd.DataFrame(
                {
                    "year": years[row],
                    "other": years[column],
                    "shared": overlap[row, column],
                    "n_series": n_series[row] * (row == column),
                    "centred": demeaned[row] * (row == column),
                }
            )

    def solve_normal_equations(terms: pd.DataFrame) -> pd.DataFrame:
        diagonal = terms[terms.year == terms.other].sort_values("year")
        overlap = (
            terms.pivot(index="year", columns="other", values="shared")
            .fillna(0)
            .to_numpy()
        )
        effects = solve_with_fixed_baseline(
            np.diag(diagonal.n_series) - overlap, diagonal.centred.to_numpy()
        )
        return pd.DataFrame(
            {year: diagonal.year, "n_series": diagonal.n_series, "effect": effects}
        )

    series = collect_histories(df, keys, year, [value]).selectExpr(
        f"history.{year} AS years", f"CAST(history.{value} AS ARRAY<DOUBLE>) AS levels"
    )
    partial_terms = series.mapInPandas(
        compute_partial_terms,
        "year int, other int, shared double, n_series bigint, centred double",
    )
    summed_terms = partial_terms.groupBy("year", "other").sum(
        "shared", "n_series", "centred"
    )
    equations = summed_terms.toDF(*partial_terms.columns).groupBy()
    return equations.applyInPandas(
        solve_normal_equations, f"{year} int, n_series bigint, effect double"
    )
