"""One-year-ahead wage models, trained across all industries and tested on the latest years."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, count, count_if, expr, lit

from wagebasket.operators.joins import join_yearly
from wagebasket.operators.regression import fit_two_regressors
from wagebasket.operators.rows import filter_not_null
from wagebasket.operators.series import series_window, lag_by_period
from wagebasket.plans.study.gdp import gdp_growth
from wagebasket.plans.study.pairs import filter_positive_wages, wage_pairs
from wagebasket.settings import HOME_COUNTRY_PREFIX
from wagebasket.sources import materialize

HELD_OUT_YEARS = 3

# Classifier features, derived from prior years only. Growth is clipped to +/-10 points, because a
# larger change is more likely a reporting error than a real change in the industry.
DECLINE_FEATURES = (
    "greatest(-10, least(10, last_growth))",
    "greatest(-10, least(10, nvl(growth_before_last, last_growth)))",
    "greatest(-10, least(10, nvl(last_gdp_growth, 0)))",
    "double(last_growth = 0)",
    "(earlier_falls + 1) / (earlier_changes + 5)",
)


def build_wage_features(
    wages: DataFrame, gdp: DataFrame, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Build features for each industry-year with positive wages in that year and the prior two.

    The targets are ``growth`` (100 times the log wage ratio) and ``declined``. All features come
    from earlier years; ``last_gdp_growth`` is null where it is unknown.
    """
    changes = wage_pairs(filter_positive_wages(wages)).selectExpr(
        "industry",
        "year_id",
        "100 * ln(double(avg_wages) / double(py_avg_wages)) AS growth",
        "avg_wages < py_avg_wages AS declined",
    )
    prior_years_window = series_window(["industry"], "year_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    features = changes.withColumns(
        {
            "last_growth": lag_by_period("growth", ["industry"], "year_id"),
            "growth_before_last": lag_by_period("growth", ["industry"], "year_id", 2),
            "earlier_changes": count("*").over(prior_years_window),
            "earlier_falls": count_if("declined").over(prior_years_window),
        }
    )
    lagged_gdp = (
        gdp_growth(gdp, prefix)
        .groupBy(expr("try_add(year_id, 1) AS year_id"))
        .agg(expr("try_divide(double(sum(gdp_growth_pct)), count(gdp_growth_pct))"))
        .toDF("year_id", "last_gdp_growth")
    )
    return join_yearly(filter_not_null(features, "last_growth"), lagged_gdp, how="left")


def predict_growth(
    features: DataFrame, held_out_years: int = HELD_OUT_YEARS
) -> DataFrame:
    """Predict growth in the held-out years by pooled OLS on prior-year wage and GDP growth.

    The prediction is null if the training years do not determine a fit.
    """
    train_df, test_df = _train_test_split(
        filter_not_null(features, "last_gdp_growth"), held_out_years
    )
    fit = fit_two_regressors(
        train_df, "growth", "last_growth", "last_gdp_growth"
    ).first()
    predicted = (
        col("last_growth") * lit(fit.first_slope)
        + col("last_gdp_growth") * lit(fit.second_slope)
        + lit(fit.intercept)
    )
    return test_df.select(
        "industry",
        "year_id",
        expr("growth AS actual_growth"),
        predicted.alias("predicted_growth"),
    )


def predict_declines(
    features: DataFrame, held_out_years: int = HELD_OUT_YEARS
) -> DataFrame:
    """Predict the probability of a wage decline in each held-out year by logistic regression.

    Falls back to the smoothed base rate if the training set does not contain both classes.
    """
    train_df, test_df = _train_test_split(features, held_out_years)
    n_samples, n_declines = train_df.selectExpr(
        "count(*)", "count_if(declined)"
    ).first()
    if 0 < n_declines < n_samples:
        probability = _fit_logistic_probability(train_df)
    else:
        probability = lit((n_declines + 1) / (n_samples + 2))
    return test_df.select(
        "industry", "year_id", "declined", probability.alias("decline_probability")
    )


def _train_test_split(
    features: DataFrame, held_out_years: int
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(features)
    (latest_year,) = materialized.selectExpr("nvl(max(year_id), 0)").first()
    is_train = col("year_id") <= latest_year - held_out_years
    return materialized.filter(is_train), materialized.filter(~is_train)


def _fit_logistic_probability(train_df: DataFrame) -> Column:
    examples = train_df.select(
        array_to_vector(array(*map(expr, DECLINE_FEATURES))).alias("features"),
        expr("double(declined) AS label"),
    )
    model = LogisticRegression(regParam=0.001).fit(examples)
    # Round to six decimal places to drop the digits that vary with task completion order.
    terms = (
        f"{weight:.6f}D * ({x})"
        for weight, x in zip(model.coefficients, DECLINE_FEATURES)
    )
    return expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")
