"""The study's catalog objects: five source tables, two views over them and two snapshot tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.operators.joins import VALID_YEAR_RANGE_SQL
from wagebasket.operators.rows import union_with_label
from wagebasket.plans.publishing.stale_years import (
    refresh_panel,
    compute_source_fingerprints,
    store_bucketed_panel,
)
from wagebasket.plans.study import panel
from wagebasket.plans.study.observations import with_price_year
from wagebasket.session import run_concurrently
from wagebasket.sources import Database, Sources
from wagebasket.sources.adapting import build_cast_expressions
from wagebasket.sources.schemas import STUDY_COLUMNS, YEAR_COLUMNS

# Maps each relation to its year column and amount expression.
RELATIONS = {
    "primary": ("year_id", "coalesce(avg_price, avg_wages)"),
    "secondary": ("year", "gdp"),
}


class NamedStudy:
    """Manage the source tables and the primary and secondary views and tables.

    Prices and payroll are partitioned by year, so ``primary_view`` prunes years that appear in only
    one of them. ``primary_table`` is bucketed and sorted by series, so year-on-year comparisons
    need no shuffle.
    """

    def __init__(self, database: Database) -> None:
        self.database = database
        self.spark = database.spark
        self.sources = Sources(self.spark, f"catalog:{database.name}")

    def publish(self, sources: Sources) -> None:
        """Define the views and build the tables, copying in sources that are not in a catalog."""
        if sources.database:
            self.sources = sources
        else:
            self.load({table: sources.read(table) for table in STUDY_COLUMNS})
        self.define_views()
        self.rebuild()

    def attach(self, sources: Sources | None = None) -> None:
        """Re-register a study published by an earlier application, without scanning any rows.

        Pass ``sources`` if they were published in place from an existing catalog.
        """
        for relation in RELATIONS:
            self.database.attach(f"{relation}_table", relation)
        if sources and sources.database:
            self.sources = sources
        else:
            for table in STUDY_COLUMNS:
                self.database.attach(table, f"sources/{table}.parquet")
        self.define_views()

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace source tables."""

        def store_table(table: str) -> None:
            df = _to_storage_schema(table, tables[table])
            year_column = YEAR_COLUMNS.get(table)
            self.database.store(
                table, df, year_column, folder=f"sources/{table}.parquet"
            )

        run_concurrently(self.spark, *(partial(store_table, table) for table in tables))

    def add_rows(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to source tables. Views update immediately; snapshot tables need a rebuild."""

        def append_to_table(table: str) -> None:
            self.database.append(
                table, _to_storage_schema(table, tables[table]), YEAR_COLUMNS.get(table)
            )

        run_concurrently(
            self.spark, *(partial(append_to_table, table) for table in tables)
        )

    def define_views(self) -> None:
        """Create or replace both views without scanning any source rows."""
        self.sources.check(STUDY_COLUMNS)
        prices_sql = self._pruned("prices", "payroll")
        payroll_sql = self._pruned("payroll", "prices")
        categories_sql = self._adapted("categories")
        industries_sql = self._adapted("industries")
        has_cent_precision = panel.has_cent_precision(
            self.sources.prices, self.sources.payroll
        )
        primary_sql = panel.build_panel_query(
            prices_sql, categories_sql, payroll_sql, industries_sql, has_cent_precision
        )
        secondary_sql = f"SELECT country, year, gdp FROM {self._adapted('economies')}"
        self.database.create_view("primary_view", primary_sql)
        self.database.create_view(
            "secondary_view", f"{secondary_sql} WHERE gdp IS NOT NULL"
        )

    def rebuild(self) -> None:
        """Overwrite both tables with the current contents of their views."""
        fingerprints = compute_source_fingerprints(self.sources)
        primary_df, secondary_df = (
            self.read(f"{relation}_view") for relation in RELATIONS
        )
        run_concurrently(
            self.spark,
            partial(store_bucketed_panel, self.database, primary_df, fingerprints),
            partial(
                self.database.store, "secondary_table", secondary_df, folder="secondary"
            ),
        )

    def refresh(self) -> None:
        """Update both tables, reading only the price and payroll years whose files have changed."""
        refresh_panel(self.database, self.sources)
        self.database.store(
            "secondary_table", self.read("secondary_view"), folder="secondary"
        )

    def read(self, name: str) -> DataFrame:
        """Read a source, view or table by case-insensitive name, including any session's writes."""
        for table in STUDY_COLUMNS:
            self.spark.catalog.refreshTable(f"{self.sources.database}.{table}")
        return (self.sources if name.lower() in STUDY_COLUMNS else self.database).read(
            name
        )

    def yearly_summary(self) -> DataFrame:
        """Return yearly row counts and totals for each view and table, to reveal stale tables."""

        def read_amounts(relation: str) -> DataFrame:
            year_column, amount_expr = RELATIONS[relation]
            dfs_by_kind = {
                kind: self.read(f"{relation}_{kind}") for kind in ("view", "table")
            }
            combined_df = union_with_label(dfs_by_kind, "object_kind")
            return combined_df.selectExpr(
                "object_kind", f"{year_column} AS year_id", f"{amount_expr} AS amount"
            )

        return (
            union_with_label(
                {relation: read_amounts(relation) for relation in RELATIONS}, "relation"
            )
            .groupBy("relation", "object_kind", "year_id")
            .agg(expr("count(*) AS n_rows"), expr("sum(amount) AS amount_sum"))
        )

    def _adapted(self, table: str) -> str:
        """Build a subquery casting a source to its schema, with ``year_id`` for fact tables."""
        qualified_name = f"{self.sources.database}.{table}"
        cast_exprs = build_cast_expressions(
            self.spark.table(qualified_name).schema, table
        )
        if table == "prices" and self.sources.stored_years(table) is not None:
            return f"(SELECT {', '.join(cast_exprs)}, year_id FROM {qualified_name})"
        subquery = f"(SELECT {', '.join(cast_exprs)} FROM {qualified_name})"
        year_expr = {"prices": "year(date_from)", "payroll": "payroll_year"}.get(table)
        return (
            f"(SELECT *, {year_expr} AS year_id FROM {subquery})"
            if year_expr
            else subquery
        )

    def _pruned(self, table: str, other_table: str) -> str:
        """Return ``_adapted``, pruning any year partitions as ``prune_to_years_of`` does."""
        if self.sources.stored_years(table) is None:
            return self._adapted(table)
        years_sql = f"SELECT DISTINCT year_id FROM {self._adapted(other_table)} WHERE year_id {VALID_YEAR_RANGE_SQL}"
        return f"""(SELECT /*+ BROADCAST(years) */ * FROM {self._adapted(table)}
                    LEFT SEMI JOIN ({years_sql}) AS years USING (year_id))"""


def _to_storage_schema(table: str, df: DataFrame) -> DataFrame:
    return with_price_year(df) if table == "prices" else df
