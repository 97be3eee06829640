"""Year-over-year wage and price growth, compared with each other and with GDP growth.

A yearly index is the unweighted mean of the series' year-over-year ratios; 100 means no change.
The study averages only the series that increased, which biases its indexes upwards and drops years
with no increases. Pass ``rising_only=False`` to average all series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from wagebasket.functions.arithmetic import count_ratios, mean_ratio
from wagebasket.operators.joins import join_lagged
from wagebasket.operators.rows import filter_not_null
from wagebasket.plans.study.gdp import gdp_growth
from wagebasket.plans.study.pairs import price_pairs, series_pairs, wage_pairs
from wagebasket.plans.study.panel import read_panel
from wagebasket.settings import GAP_THRESHOLD, GDP_LAGS, HOME_COUNTRY_PREFIX
from wagebasket.sources import Sources


def compute_wage_growth_index(
    panel: DataFrame, modes: Sequence[bool] = (True, False)
) -> DataFrame:
    """Compute the yearly wage index and industry count for each ``rising_only`` mode."""
    return _index_by_mode(wage_pairs(panel), "avg_wages", "y_y_wages_pct", modes)


def compute_price_growth_index(
    panel: DataFrame, modes: Sequence[bool] = (True, False)
) -> DataFrame:
    """Compute the yearly price index and food count for each ``rising_only`` mode."""
    return _index_by_mode(price_pairs(panel), "avg_price", "y_y_price_pct", modes)


def compute_yearly_indexes(panel: DataFrame, rising_only: bool = True) -> DataFrame:
    """Compute the wage and price indexes for the years that have both."""
    indexes = (
        series_pairs(panel)
        .groupBy("year_id")
        .agg(
            mean_ratio("avg_wages", "py_avg_wages", rising_only).alias("y_y_wages_pct"),
            mean_ratio("avg_price", "py_avg_price", rising_only).alias("y_y_price_pct"),
        )
    )
    return filter_not_null(indexes, "y_y_wages_pct", "y_y_price_pct")


def compute_yearly_gaps(panel: DataFrame, rising_only: bool = True) -> DataFrame:
    """Compute both yearly indexes and their gap (prices minus wages) in percentage points."""
    gap_expr = "y_y_price_pct - y_y_wages_pct AS y_y_w_p_diff_pct"
    return compute_yearly_indexes(panel, rising_only).selectExpr("*", gap_expr)


def price_wage_gap(panel: DataFrame, rising_only: bool = True) -> DataFrame:
    """Return the results of ``compute_yearly_gaps`` sorted by ascending gap."""
    return compute_yearly_gaps(panel, rising_only).orderBy(
        "y_y_w_p_diff_pct", "year_id"
    )


def flag_gaps_above_threshold(
    gaps: DataFrame, threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Flag gaps from ``compute_yearly_gaps`` strictly above ``threshold``, and sort by year."""
    return gaps.withColumn("exceeds", col("y_y_w_p_diff_pct") > threshold).orderBy(
        "year_id"
    )


def build_growth_points(
    panel: DataFrame,
    gdp: DataFrame,
    prefix: str = HOME_COUNTRY_PREFIX,
    lags: Sequence[int] = GDP_LAGS,
    rising_only: bool = True,
) -> DataFrame:
    """Join each year's wage and price growth to GDP growth from ``lag_years`` earlier.

    Growth is the rounded index minus 100. Returns one row per year, lag and matching country.
    """
    indexes = compute_yearly_indexes(panel, rising_only)
    return join_lagged(gdp_growth(gdp, prefix), indexes, lags).selectExpr(
        "lag_years",
        "country",
        "year_id",
        "y_y_wages_pct - 100 AS wages_growth_pct",
        "y_y_price_pct - 100 AS price_growth_pct",
        "gdp_growth_pct",
    )


def read_growth_points(
    sources: Sources, prefix: str = HOME_COUNTRY_PREFIX, rising_only: bool = True
) -> DataFrame:
    """Read the source tables and apply ``build_growth_points``."""
    return build_growth_points(
        read_panel(sources), sources.economies, prefix, rising_only=rising_only
    )


def growth_table(points: DataFrame, lag: int) -> DataFrame:
    """Return the growth points for one lag, sorted by year. Lagged GDP gets a ``py_`` prefix."""
    gdp_col = "py_gdp_growth_pct" if lag else "gdp_growth_pct"
    filtered = points.filter(col("lag_years") == lag).withColumnRenamed(
        "gdp_growth_pct", gdp_col
    )
    columns = ["year_id", "wages_growth_pct", "price_growth_pct", gdp_col, "country"]
    return filtered.select(*columns).orderBy("year_id", "country")


def growth_vs_gdp(
    panel: DataFrame,
    gdp: DataFrame,
    prefix: str = HOME_COUNTRY_PREFIX,
    lag: int = 0,
    rising_only: bool = True,
) -> DataFrame:
    """Compare wage and price growth with GDP growth in the same year or ``lag`` years earlier."""
    return growth_table(
        build_growth_points(panel, gdp, prefix, [lag], rising_only), lag
    )


def _index_by_mode(
    pairs: DataFrame, value_col: str, index_col: str, modes: Sequence[bool]
) -> DataFrame:
    index_structs = [
        struct(
            lit(rising_only).alias("rising_only"),
            count_ratios(value_col, f"py_{value_col}", rising_only).alias("n_series"),
            mean_ratio(value_col, f"py_{value_col}", rising_only).alias(index_col),
        )
        for rising_only in modes
    ]
    return (
        pairs.groupBy("year_id")
        .agg(array(*index_structs).alias("indexes"))
        .selectExpr("year_id", "inline(indexes)")
        .filter("n_series > 0")
        .select("rising_only", "year_id", "n_series", index_col)
    )
