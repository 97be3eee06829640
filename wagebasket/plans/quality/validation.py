"""Data quality checks for source tables. Invalid rows are reported without failing the job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.operators.rows import union_with_label
from wagebasket.sources import Sources
from wagebasket.sources.schemas import SOURCE_COLUMNS


class ColumnRoles(NamedTuple):
    """The source columns to validate, and the lookup table that the key references."""

    key: str
    period: str
    amount: str
    lookup: str
    lookup_key: str


VALIDATED_SOURCES = {
    "prices": ColumnRoles("category_code", "date_from", "value", "categories", "code"),
    "payroll": ColumnRoles(
        "industry_branch_code", "payroll_year", "value", "industries", "code"
    ),
    "economies": ColumnRoles("country", "year", "gdp", "countries", "country"),
}


def count_violations(df: DataFrame, lookup: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Count ``bad_rows`` per ``rule``, along with the table's ``total_rows``, in a single scan.

    Duplicates are detected by comparing entire rows rather than relying on source ids.
    """
    rule_exprs = {
        "null_key": f"if({roles.key} IS NULL, copies, 0)",
        "null_period": f"if({roles.period} IS NULL, copies, 0)",
        "null_amount": f"if({roles.amount} IS NULL, copies, 0)",
        "nonpositive_amount": f"if({roles.amount} <= 0, copies, 0)",
        "repeated_row": "copies - 1",
    }
    count_exprs = {**rule_exprs, "total_rows": "copies"}
    counts_by_key = (
        df.groupBy(*df.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(roles.key)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()))
    )
    lookup_keys = lookup.selectExpr(
        f"{roles.lookup_key} AS {roles.key}", "true AS is_listed"
    )
    unknown_key_expr = (
        f"if({roles.key} IS NOT NULL AND is_listed IS NULL, total_rows, 0)"
    )
    totals = counts_by_key.join(lookup_keys, roles.key, "left").selectExpr(
        f"nvl(sum({unknown_key_expr}), 0) AS unknown_key",
        *(f"nvl(sum({name}), 0) AS {name}" for name in count_exprs),
    )
    counts_by_rule = totals.unpivot(
        "total_rows", ["unknown_key", *rule_exprs], "rule", "bad_rows"
    )
    return counts_by_rule.select("rule", "bad_rows", "total_rows")


def validate_sources(sources: Sources) -> DataFrame:
    """Count rule violations per ``source_table``. Raises ``SchemaError`` on a schema mismatch."""
    sources.check(
        {
            table: SOURCE_COLUMNS[table]
            for table in (*VALIDATED_SOURCES, "categories", "industries")
        }
        | {"countries": ["country"]}
    )
    reports = {
        table: count_violations(sources.read(table), sources.read(roles.lookup), roles)
        for table, roles in VALIDATED_SOURCES.items()
    }
    return union_with_label(reports, "source_table")
