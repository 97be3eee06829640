"""Record linkage for food codes that refer to the same product under different spellings.

The study groups by exact name, so a new spelling starts a new series. Two rules merge them:

* Names that differ only in case, accents, Unicode form, spacing or punctuation share a normalised
  name (``spelling``) and are always treated as one food.
* Spellings that differ by a single typo may be different products. They are linked only if the
  price history is continuous: one starts soon after the other ends, at a similar unit price. If a
  pack size is unknown or the unit changes to or from pieces, prices are not comparable, and the
  gap must be at most three months.

Matching avoids an all-pairs comparison and never truncates names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    explode_outer,
    expr,
    lag,
    lit,
    nullif,
    xxhash64,
)

from wagebasket.functions.text import spelling, typo_keys
from wagebasket.operators.aggregates import deduplicate_by_key, totals
from wagebasket.operators.chains import find_chain_roots
from wagebasket.operators.rows import filter_not_null
from wagebasket.plans.study.observations import HAS_PACK, with_price_year
from wagebasket.sources import materialize

MAX_GAP_DAYS = 730
MAX_UNPRICED_GAP_DAYS = 92
MAX_PRICE_RATIO = 1.3
# Dates further than this from a code's main sale period are treated as placeholders or errors.
MAX_GAP_YEARS = 10


def match_names(
    categories: DataFrame,
    prices: DataFrame,
    max_gap_days: int = MAX_GAP_DAYS,
    max_price_ratio: float = MAX_PRICE_RATIO,
) -> DataFrame:
    """Map each named food code to its price series, returning one row per code.

    ``series_code`` and ``series_name`` come from the series' canonical (lead) code: the one with
    the most observations, preferring codes with a known pack size.

    ``link`` is the match type: ``lead``, ``same_name``, ``respelled``, or ``relisted`` for a fuzzy
    match. Multiplying a price by ``price_factor`` converts it to the lead code's pack size; the
    factor is null if the pack sizes are not comparable.
    """
    codes = materialize(
        _enrich_named_codes(categories, _summarise_sale_periods(prices))
    )
    links = _find_predecessors(
        _compute_spelling_spans(codes), max_gap_days, max_price_ratio
    )
    members = codes.join(
        find_chain_roots(links, "spelling", "predecessor"), "spelling", "left"
    )
    members = members.withColumn("root", coalesce("root", "spelling"))

    lead_struct = (
        "struct(category_code, food_category, spelling, price_value, price_unit)"
    )
    sort_key = (
        "struct(price_value IS NULL OR price_unit IS NULL, -n_values, category_code)"
    )
    lead_codes = members.groupBy("root").agg(
        expr(f"min_by({lead_struct}, {sort_key}) AS lead")
    )
    return members.join(lead_codes, "root").selectExpr(
        "category_code",
        "food_category",
        "lead.category_code AS series_code",
        "lead.food_category AS series_name",
        """CASE WHEN category_code = lead.category_code THEN 'lead'
                WHEN food_category = lead.food_category THEN 'same_name'
                WHEN spelling = lead.spelling THEN 'respelled'
                ELSE 'relisted'
           END AS link""",
        "year(first_date) AS first_year",
        "year(last_date) AS last_year",
        "n_values",
        """CASE WHEN category_code = lead.category_code THEN 1D
                WHEN price_unit = lead.price_unit THEN lead.price_value / price_value
           END AS price_factor""",
    )


def compute_linked_annual_prices(matches: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the annual mean of positive prices for each series from ``match_names``.

    Prices are scaled to the lead code's pack size. A code whose pack size is not comparable is
    treated as a separate series.
    """
    series_lookup = matches.selectExpr(
        "category_code",
        "if(price_factor IS NULL, category_code, series_code) AS series_code",
        "if(price_factor IS NULL, food_category, series_name) AS series_name",
        "nvl(price_factor, 1) AS price_factor",
    )
    return (
        totals(_filter_valid_prices(prices), ["category_code", "year_id"])
        .join(series_lookup, "category_code")
        .groupBy("series_code", "series_name", "year_id")
        .agg(
            expr("count(*) AS n_codes"),
            expr("sum(n_values) AS n_values"),
            expr("sum(total * price_factor) / sum(n_values) AS avg_price"),
        )
    )


def _filter_valid_prices(prices: DataFrame) -> DataFrame:
    return filter_not_null(
        with_price_year(prices), "category_code", "date_from"
    ).filter("value > 0")


def _summarise_sale_periods(prices: DataFrame) -> DataFrame:
    """Return each code's sale period and its geometric mean price in the first and last year.

    Long gaps split a code's history into periods (``spell``). The period with the most
    observations is used, preferring those that span more than one date.
    """
    date_aggs = (
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
    )
    year_window = Window.partitionBy("category_code").orderBy("year_id")
    endpoints = "struct(first_date, last_date, first_price, last_price)"
    return (
        _filter_valid_prices(prices)
        .selectExpr("*", "date_from AS first_date", "date_from AS last_date")
        .groupBy("category_code", "year_id")
        .agg(
            *date_aggs,
            expr("count(*) AS n_values"),
            expr("exp(avg(ln(value))) AS price"),
        )
        .withColumn("gap", col("year_id") - lag("year_id").over(year_window))
        .withColumn("spell", count_if(col("gap") > MAX_GAP_YEARS).over(year_window))
        .groupBy("category_code", "spell")
        .agg(
            *date_aggs,
            expr("sum(n_values) AS n_values"),
            expr("min_by(price, year_id) AS first_price"),
            expr("max_by(price, year_id) AS last_price"),
        )
        .groupBy("category_code")
        .agg(
            expr("sum(n_values) AS n_values"),
            expr(
                f"max_by({endpoints}, struct(first_date < last_date, n_values, spell)) AS main"
            ),
        )
        .select("category_code", "n_values", "main.*")
    )


def _enrich_named_codes(categories: DataFrame, sale_periods: DataFrame) -> DataFrame:
    """Add the normalised name, pack size and sale period to each named code.

    A name without letters or digits gets a unique key, so it matches no other name.
    """
    fallback_key = expr("concat('#', string(code))")
    codes = filter_not_null(categories, "name").select(
        expr("code AS category_code"),
        expr("name AS food_category"),
        coalesce(nullif(spelling("name"), lit("")), fallback_key).alias("spelling"),
        expr(
            f"if({HAS_PACK}, price_value / if(price_unit = 'g', 1000, 1), NULL) AS price_value"
        ),
        expr("if(price_unit = 'g', 'kg', price_unit) AS price_unit"),
    )
    return codes.join(sale_periods, "category_code", "left").fillna({"n_values": 0})


def _compute_spelling_spans(codes: DataFrame) -> DataFrame:
    """Return the date, unit and unit price at the start and end of each spelling's sale period.

    The unit is null if the pack size is unknown. Ties on date prefer codes with a known pack size.
    """

    def event_sql(bound: str) -> str:
        return (
            f"struct({bound}_date AS day, unit, {bound}_price / price_value AS price)"
        )

    return (
        filter_not_null(codes, "first_date")
        .withColumn("unit", expr("nvl2(price_value, price_unit, NULL)"))
        .groupBy("spelling")
        .agg(
            expr(
                f"min_by({event_sql('first')}, struct(first_date, unit IS NULL, category_code))"
            ),
            expr(
                f"max_by({event_sql('last')}, struct(last_date, unit IS NOT NULL, category_code))"
            ),
        )
        .toDF("spelling", "opening", "closing")
    )


def _find_predecessors(
    spans: DataFrame, max_gap_days: int, max_price_ratio: float
) -> DataFrame:
    """Find each spelling's ``predecessor``, if any.

    Typo keys act as blocking keys; a block holds at most one spelling per letter and position.
    Start and end events are sorted together within a block, and each start is compared with the
    latest preceding end, both overall and for the same unit. Links therefore run forward in time
    and cannot form cycles. Long names have many typo keys, so spellings are shuffled as hashed
    ids. The text is joined back only for candidate pairs, to rule out hash collisions.
    """
    hashed = spans.withColumn("id", xxhash64("spelling"))
    events = (
        hashed.withColumn("typo_key", explode_outer(typo_keys("spelling")))
        .selectExpr("*", "stack(2, false, opening, true, closing) AS (closes, event)")
        .select("typo_key", "id", "closes", "event.*")
    )

    def latest_end_event(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("day", "closes", "id")
        return expr("last(if(closes, struct(day, id, unit, price), NULL), true)").over(
            window
        )

    gap_days = datediff("day", "closed.day")
    ratio = expr(
        "greatest(try_divide(price, closed.price), try_divide(closed.price, price))"
    )
    has_similar_price = expr("unit = closed.unit") & (ratio <= max_price_ratio)
    is_incomparable = expr(
        "nvl(unit != closed.unit AND 'ks' IN (unit, closed.unit), true)"
    )
    end_events = array(
        latest_end_event("typo_key"), latest_end_event("typo_key", "unit")
    )
    candidates = (
        events.withColumn("closings", end_events)
        .filter("NOT closes")
        .withColumn("closed", explode("closings"))
        .filter(gap_days <= max_gap_days)
        .filter(
            has_similar_price | (is_incomparable & (gap_days <= MAX_UNPRICED_GAP_DAYS))
        )
        .selectExpr("id", "closed.day AS ended", "closed.id AS earlier_id")
        .distinct()
        .join(hashed.select("id", "spelling"), "id")
        .join(
            hashed.selectExpr("id AS earlier_id", "spelling AS predecessor"),
            "earlier_id",
        )
        .filter("levenshtein(spelling, predecessor, 2) >= 0")
        .select("spelling", "ended", "predecessor")
    )
    return deduplicate_by_key(candidates, ["spelling"], ["ended"], last=True)
