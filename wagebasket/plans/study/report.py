"""Summary metrics for the study's research questions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagebasket.operators.ranking import filter_extreme_rows
from wagebasket.operators.rows import union_with_label
from wagebasket.plans.study import fits, growth, prices, wages
from wagebasket.settings import HOME_COUNTRY_PREFIX


def study_answers(
    panel: DataFrame, gdp: DataFrame, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Return the summary metrics for each ``question``, with their ``subject`` and year, if any."""
    slowest_rising = filter_extreme_rows(
        prices.compute_total_changes(panel), "total_pct_change"
    )
    largest_gaps = filter_extreme_rows(
        growth.compute_yearly_gaps(panel), "y_y_w_p_diff_pct", largest=True
    )
    best_fits = fits.rank_gdp_fits(
        growth.build_growth_points(panel, gdp, prefix)
    ).filter("fit_rank = 1")
    results_by_question = {
        1: wages.declining_industries(panel).selectExpr(
            "'declining industries' AS subject", "double(count(*)) AS figure"
        ),
        2: wages.purchasing_power(panel).selectExpr(
            "food_category AS subject",
            "year_id",
            "double(units_per_avg_wage) AS figure",
        ),
        3: slowest_rising.selectExpr(
            "food_category AS subject", "double(total_pct_change) AS figure"
        ),
        4: largest_gaps.selectExpr(
            "'largest gap' AS subject", "year_id", "double(y_y_w_p_diff_pct) AS figure"
        ),
        5: best_fits.selectExpr(
            "concat_ws('|', country, response, string(lag_years)) AS subject",
            "r2 AS figure",
        ),
    }
    return union_with_label(results_by_question, "question").select(
        "question", "subject", "year_id", "figure"
    )
