"""Build and store the study tables once, then run all analyses against them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from wagebasket.functions.text import quoted
from wagebasket.operators.rows import stack, union_with_label
from wagebasket.plans.study import growth, prices, wages
from wagebasket.plans.study.gdp import build_gdp, country_gdp
from wagebasket.plans.study.panel import read_panel
from wagebasket.session import run_concurrently
from wagebasket.settings import HOME_COUNTRY_PREFIX
from wagebasket.sources import Sources, Warehouse, create_view, materialize
from wagebasket.sources.files import Folder
from wagebasket.sources.schemas import SOURCE_COLUMNS, STUDY_COLUMNS

PRIMARY_VIEW = "primary_view"
SECONDARY_VIEW = "secondary_view"

PANEL_ANALYSES = {
    "wage_trends": wages.wage_trends,
    "declining_industries": wages.declining_industries,
    "purchasing_power": wages.purchasing_power,
    "price_changes": prices.price_changes,
    "mean_price_change": prices.mean_price_change,
    "cumulative_price_change": prices.cumulative_price_change,
    "price_wage_gap": growth.price_wage_gap,
}

# Growth table names, keyed by the GDP lag in years.
GROWTH_TABLES = {0: "growth_vs_gdp", 1: "growth_vs_lagged_gdp"}

# The key metric column of each analysis, and the display names of columns renamed in reports.
KEY_METRIC_COLUMNS = {
    "wage_trends": "y_y_koef",
    "declining_industries": None,
    "purchasing_power": "units_per_avg_wage",
    "price_changes": "y_y_koef_pct",
    "mean_price_change": "avg_y_y_pct",
    "cumulative_price_change": "total_pct_change",
    "price_wage_gap": "y_y_w_p_diff_pct",
    "growth_vs_gdp": "gdp_growth_pct",
    "growth_vs_lagged_gdp": "py_gdp_growth_pct",
}
REPORT_HEADINGS = {"units_per_avg_wage": "units per avg. wage"}


def primary_view(sources: Sources) -> DataFrame:
    """Create or replace a view for previewing the primary table before it is stored."""
    return create_view(read_panel(sources), PRIMARY_VIEW)


def secondary_view(sources: Sources) -> DataFrame:
    """Create or replace a view for previewing the secondary table before it is stored."""
    return create_view(build_gdp(sources.economies), SECONDARY_VIEW)


def store_primary(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``primary`` table from its view and return the stored rows."""
    return warehouse.store("primary", primary_view(sources))


def store_secondary(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``secondary`` table from its view and return the stored rows."""
    return warehouse.store("secondary", secondary_view(sources))


def store_study_tables(sources: Sources, warehouse: Warehouse) -> list[DataFrame]:
    """Write the primary and secondary tables concurrently and return the stored rows."""
    return run_concurrently(
        sources.spark,
        partial(store_primary, sources, warehouse),
        partial(store_secondary, sources, warehouse),
    )


def run_analysis(
    warehouse: Warehouse, analysis: str, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Run one of the nine analyses on the stored tables without building or modifying them."""
    if analysis not in KEY_METRIC_COLUMNS:
        raise ValueError(
            f"There is no analysis {analysis}; choose from {', '.join(KEY_METRIC_COLUMNS)}"
        )
    panel = warehouse.result("primary").read()
    if analysis in PANEL_ANALYSES:
        return PANEL_ANALYSES[analysis](panel)
    (lag,) = (lag for lag, name in GROWTH_TABLES.items() if name == analysis)
    return growth.growth_vs_gdp(
        panel, warehouse.result("secondary").read(), prefix, lag
    )


def run_analysis_with_headings(
    warehouse: Warehouse, analysis: str, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Call ``run_analysis`` and rename the result's columns using ``REPORT_HEADINGS``."""
    return run_analysis(warehouse, analysis, prefix).withColumnsRenamed(REPORT_HEADINGS)


def compute_key_metrics(
    warehouse: Warehouse, prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Return the subject, year and key metric for every row of the nine analyses, unsorted."""
    # Under a union, Spark keeps an analysis's final sort and reruns the analysis to sample range
    # boundaries. Under a join it eliminates the sort, so cross join with a single row.
    single_row = broadcast(warehouse.spark.range(0, 1, numPartitions=1).select())

    def select_key_metric(analysis: str) -> DataFrame:
        result = run_analysis_with_headings(warehouse, analysis, prefix).crossJoin(
            single_row
        )
        heading = REPORT_HEADINGS.get(
            KEY_METRIC_COLUMNS[analysis], KEY_METRIC_COLUMNS[analysis]
        )

        def resolve_column(*candidates: str | None) -> Column:
            return next(
                (col(quoted(name)) for name in candidates if name in result.columns),
                lit(None),
            )

        return result.select(
            lit(analysis).alias("analysis"),
            resolve_column("industry", "food_category", "country")
            .cast("string")
            .alias("subject"),
            resolve_column("year_id").cast("int").alias("year_id"),
            lit(heading).cast("string").alias("heading"),
            resolve_column(heading).cast("double").alias("figure"),
        )

    return stack(*map(select_key_metric, KEY_METRIC_COLUMNS))


def create_stored_views(
    warehouse: Warehouse, prefix: str = HOME_COUNTRY_PREFIX
) -> None:
    """Register the stored tables and the nine analyses as SQL views without reading any source.

    The table views are ``primary_table`` and ``secondary_table``; analysis views use the job name.
    """
    for name in ("primary", "secondary"):
        create_view(warehouse.result(name).read(), f"{name}_table")
    for analysis in KEY_METRIC_COLUMNS:
        create_view(run_analysis(warehouse, analysis, prefix), analysis)


def read_by_name(sources: Sources, warehouse: Warehouse, name: str) -> DataFrame:
    """Resolve a case-insensitive dataset name to a DataFrame.

    Lookup order: source tables, the two study views, warehouse tables, analyses of the stored
    tables, then tables or views in the source database or the Spark catalog.
    """
    spark = sources.spark
    normalised_name = name.lower()
    view_builders = {PRIMARY_VIEW: primary_view, SECONDARY_VIEW: secondary_view}
    folder = {"primary_table": "primary", "secondary_table": "secondary"}.get(
        normalised_name, normalised_name
    )
    if normalised_name in SOURCE_COLUMNS:
        return sources.read(normalised_name)
    if normalised_name in view_builders:
        return view_builders[normalised_name](sources)
    if Folder(spark, warehouse.path).has_folder(folder):
        return warehouse.result(folder).read()
    if normalised_name in KEY_METRIC_COLUMNS:
        return run_analysis(warehouse, normalised_name)
    for table_name in (
        (f"{sources.database}.{name}", name) if sources.database else (name,)
    ):
        if spark.catalog.tableExists(table_name):
            return spark.table(table_name)
    raise FileNotFoundError(
        f"{name} is no source, no view and no table in {warehouse.path}"
    )


def export_growth(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export both growth tables as CSV and return the growth points read back from the files."""

    def round_trip(lag: int) -> DataFrame:
        export = warehouse.export(GROWTH_TABLES[lag]).replace(
            growth.growth_table(points, lag)
        )
        return export.read().withColumnRenamed("py_gdp_growth_pct", "gdp_growth_pct")

    tables = run_concurrently(
        warehouse.spark, *(partial(round_trip, lag) for lag in GROWTH_TABLES)
    )
    return union_with_label(dict(zip(GROWTH_TABLES, tables)), "lag_years").select(
        *points.columns
    )


def run_study(
    sources: Sources, warehouse: Warehouse, prefix: str = HOME_COUNTRY_PREFIX
) -> dict[str, DataFrame]:
    """Store both tables, the spot check, the nine analyses and the exports; return the outputs.

    Every output is fully overwritten, so the study can be rerun after a failure at any point.
    """
    sources.check(STUDY_COLUMNS)
    panel, gdp = store_study_tables(sources, warehouse)
    outputs = {"primary_table_build": panel, "secondary_table_build": gdp}

    def run_and_store(
        name: str, analysis: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> None:
        outputs[name] = warehouse.store(f"results/{name}", analysis(df))

    def run_growth_analyses() -> None:
        points = materialize(growth.build_growth_points(panel, gdp, prefix))
        for lag, name in GROWTH_TABLES.items():
            run_and_store(name, partial(growth.growth_table, lag=lag), points)
        export_growth(points, warehouse)

    spot_check = partial(country_gdp, prefix=prefix)
    run_concurrently(
        sources.spark,
        run_growth_analyses,
        partial(
            run_and_store, "country_gdp_check", spot_check, secondary_view(sources)
        ),
        *(
            partial(run_and_store, name, analysis, panel)
            for name, analysis in PANEL_ANALYSES.items()
        ),
    )
    return outputs


def count_output_rows(
    spark: SparkSession, outputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``row_count`` for each ``output_name``, with 0 for empty outputs."""
    row_markers = {
        name: output.selectExpr("1 AS counted") for name, output in outputs.items()
    }
    output_names = spark.range(1).select(
        explode(lit(list(outputs))).alias("output_name")
    )
    return (
        stack(output_names, union_with_label(row_markers, "output_name"))
        .groupBy("output_name")
        .agg(expr("count(counted) AS row_count"))
    )
