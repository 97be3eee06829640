"""Tests for source type coercion and exact means across numeric types."""

from __future__ import annotations

import math
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import category, industry, wage, write_rows
from wagebasket.operators.aggregates import period_mean
from wagebasket.plans.publishing.jobs import imported_means
from wagebasket.plans.steps import jobs as steps
from wagebasket.plans.study import jobs
from wagebasket.sources import SchemaError, Sources
from wagebasket.sources.schemas import STUDY_COLUMNS

ONE_PRICE = {"category_code": [1], "date_from": [date(2020, 1, 1)], "value": [1.0]}


def exact_rounded_mean(values: list, places: int) -> Fraction | None:
    non_null = [Fraction(str(value)) for value in values if value is not None]
    if not non_null:
        return None
    scaled = sum(non_null) / len(non_null) * 10**places
    rounded_abs = math.floor(abs(scaled) + Fraction(1, 2))
    return Fraction(rounded_abs if scaled > 0 else -rounded_abs, 10**places)


@pytest.fixture
def with_prices(tmp_path):
    """Return a factory that writes source tables with one price export per column dict."""

    def write_sources(*exports: dict, **options) -> str:
        write_rows(tmp_path / "categories.parquet", "categories", [category(1, "Salt")])
        write_rows(
            tmp_path / "industries.parquet", "industries", [industry("A", "Mill")]
        )
        payroll_rows = [wage("?", year, 1) for year in range(2000, 2100)]
        write_rows(tmp_path / "payroll.parquet", "payroll", payroll_rows)
        for index, columns in enumerate(exports):
            export_dir = Path(tmp_path, "prices.parquet", f"export {index}")
            export_dir.mkdir(parents=True)
            pq.write_table(pa.table(columns), export_dir / "rows.parquet", **options)
        return str(tmp_path)

    return write_sources


def test_results_are_independent_of_column_types_and_order(spark, sample_dir, tmp_path):
    type_map = {"date": "timestamp_ntz", "int": "double", "bigint": "decimal(20,0)"}
    for table in STUDY_COLUMNS:
        df = Sources(spark, sample_dir).read(table)
        dtypes = {name: type_map.get(dtype, dtype) for name, dtype in df.dtypes} | {
            "value": "double"
        }
        cast_exprs = (
            f"CAST({c} AS {dtypes[c]}) AS {c.upper()}" for c in reversed(df.columns)
        )
        df.selectExpr(*cast_exprs, "0 AS year_id").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for name in (
        "primary_table_build",
        "annual_prices",
        "annual_wages",
        "growth_vs_gdp",
    ):
        assert_matches_sql(getattr(jobs, name)(spark, str(tmp_path)), name, sample_dir)


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Anchorage"])
@pytest.mark.parametrize("old_format", [False, True])
def test_timestamp_year_is_independent_of_session_time_zone(
    spark, with_prices, zone, old_format
):
    timestamps = [
        datetime(2020, 1, 1),
        datetime(2020, 12, 31, 23, 59, 59, 999999),
        None,
    ]
    exports = (
        {
            "category_code": [1] * 3,
            "date_from": pa.array(timestamps, dtype),
            "value": [1, 2, 99],
        }
        for dtype in (pa.timestamp("us"), pa.timestamp("us", UTC))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    data_dir = with_prices(*exports, use_deprecated_int96_timestamps=old_format)
    assert collect_rows(imported_means(session, data_dir)) == [
        ("price", "Salt", 2020, 4, 1.5)
    ]


def test_mixed_type_exports_preserve_precision_before_averaging(
    spark, with_prices, warehouse
):
    rng = random.Random(0)
    dates = [date(year, 6, 1) for year in range(2000, 2100)]
    doubles = [rng.randrange(-9000, 9000) / 1000 for _ in dates]
    decimals = [Decimal(rng.randrange(900)).scaleb(-2) for _ in dates]
    # Each mean falls exactly on a half-cent rounding boundary, or just above or below it.
    wide_decimals = [
        Decimal(rng.choice(["0.015", "-3.015"]))
        - Decimal(str(x))
        - d
        + Decimal(f"{i % 3 - 1}E-20")
        for i, (x, d) in enumerate(zip(doubles, decimals))
    ]
    codes = pa.array([1] * len(dates), pa.int16())
    data_dir = with_prices(
        {"category_code": codes, "date_from": dates, "value": decimals},
        {
            "VALUE": doubles,
            "Date_From": dates,
            "CATEGORY_CODE": codes.cast(pa.float64()),
        },
        {
            "date_from": dates,
            "value": pa.array(wide_decimals, pa.decimal128(38, 30)),
            "category_code": codes,
        },
    )
    expected_means = [
        float(exact_rounded_mean(values, 2))
        for values in zip(doubles, decimals, wide_decimals)
    ]
    result_df = imported_means(spark, data_dir, warehouse=warehouse.path).orderBy(
        "year_id"
    )
    assert collect_rows(result_df, "n_values", "mean_value") == [
        (3, mean) for mean in expected_means
    ]
    stored_df = warehouse.result("primary").read().orderBy("year_id")
    assert [mean for (mean,) in collect_rows(stored_df, "avg_price")] == expected_means


@pytest.mark.parametrize(
    ("changed", "message"),
    [
        ({"value": None}, "prices.value should be .* but is missing in export 1"),
        (
            {"date_from": ["2020-01-01"]},
            "date_from should be date but is string in export 1",
        ),
    ],
)
def test_invalid_schema_fails_fast_and_names_the_export(
    spark, with_prices, changed, message
):
    invalid_export = {
        name: values for name, values in (ONE_PRICE | changed).items() if values
    }
    with pytest.raises(SchemaError, match=message):
        Sources(spark, with_prices(ONE_PRICE, invalid_export)).read("prices")


@pytest.mark.parametrize(
    "changed",
    [
        {"value": [math.nan]},
        {"value": [1e-25]},
        {"value": [1e30]},
        {"category_code": [1.5]},
    ],
)
def test_lossy_cast_fails_the_job(spark, with_prices, changed):
    data_dir = with_prices(ONE_PRICE | changed)
    with pytest.raises(Exception, match="which does not fit"):
        jobs.primary_table_build(spark, data_dir)


def test_missing_column_fails_only_jobs_that_read_it(spark, with_prices):
    value = pa.array([1.005], pa.float32())
    data_dir = with_prices(ONE_PRICE | {"value": value})
    assert collect_rows(jobs.annual_prices(spark, data_dir), "avg_price") == [(1.01,)]
    with pytest.raises(
        Exception, match="prices.price_id should be bigint but is missing"
    ):
        steps.price_years(spark, data_dir).collect()


def compute_group_means(spark, groups: list[list], dtype: str, places: int) -> list:
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    means_df = period_mean(
        spark.createDataFrame(rows, f"t int, v {dtype}"), [], "t", "v", places, "m"
    )
    return [row.m for row in means_df.orderBy("t").collect()]


@pytest.mark.parametrize("places", [0, 2, 9])
def test_double_means_match_exact_arithmetic(spark, places):
    rng = random.Random(places)
    random_doubles = list(
        filter(math.isfinite, struct.unpack("300d", rng.randbytes(2400)))
    )
    groups = [
        [1.005],
        [None],
        [-0.0, None],
        [0.01, -5e-324],
        [1.7e308, 1.7e308],
        [1e300, 1.5, -1e300],
        [2e23, -1e23, -1e23, 2.0],
        *(rng.sample(random_doubles, 3) for _ in range(100)),
        *([rng.randrange(-2000, 2000) / 1000 for _ in range(2)] for _ in range(200)),
    ]
    exact_means = (exact_rounded_mean(group, places) for group in groups)
    assert compute_group_means(spark, groups, "double", places) == [
        mean and float(mean) for mean in exact_means
    ]


@pytest.mark.parametrize(("scale", "places"), [(0, 0), (10, 2), (10, 10), (38, 5)])
def test_max_precision_decimal_means_match_exact_arithmetic(spark, scale, places):
    rng = random.Random(scale)
    max_unscaled = 10**38 - 1
    unscaled = [[max_unscaled] * 9, [-max_unscaled, max_unscaled, 1], [5], [0]]
    unscaled += [
        [rng.randint(-(10**n) + 1, 10**n - 1) for _ in range(4)] for n in range(1, 39)
    ]
    groups = [[Decimal(f"{n}E-{scale}") for n in group] for group in unscaled]
    actual = compute_group_means(spark, groups, f"decimal(38,{scale})", places)
    assert list(map(Fraction, actual)) == [
        exact_rounded_mean(group, places) for group in groups
    ]


def test_non_finite_values_propagate_to_the_mean(spark):
    groups = [[math.inf, 1.0], [-math.inf], [math.inf, -math.inf], [math.nan, 1.0]]
    assert list(map(str, compute_group_means(spark, groups, "double", 2))) == [
        "inf",
        "-inf",
        "nan",
        "nan",
    ]


def test_unit_prices_match_exact_arithmetic(spark, awkward_dir):
    sources, groups = Sources(spark, awkward_dir), {}
    categories_by_code = {row.code: row for row in sources.categories.collect()}
    for row in sources.prices.filter("date_from IS NOT NULL").collect():
        _, name, quantity, unit = categories_by_code.get(row.category_code, [None] * 4)
        if unit is not None and 0 < (quantity or 0) < math.inf:
            unit_price = None if row.value is None else float(row.value) / quantity
            groups.setdefault((name, unit, row.date_from.year), []).append(unit_price)
    means = {key: exact_rounded_mean(values, 6) for key, values in groups.items()}
    expected = [
        (*key, mean if mean is None else float(mean)) for key, mean in means.items()
    ]
    assert_same_rows(
        steps.unit_prices(spark, awkward_dir).collect(), expected, tolerance=1e-15
    )
