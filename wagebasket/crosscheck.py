"""Independent DuckDB reference queries for validating job results on small datasets.

Each package stores its queries in a ``sql`` directory, one file per result. A file declares its
dependencies in header lines such as ``-- uses: price_cents, wage_units``.

DuckDB divides decimals in floating point, so the queries use integer arithmetic instead:
``(2 * n + sign(n) * abs(d)) // (2 * d)`` is ``n / d`` rounded half away from zero.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

from wagebasket.catalog import JOB_PACKAGES

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order, dependencies first."""
    headers = [
        line
        for line in _load_statements()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    direct_deps = [
        dep for line in headers for dep in line.removeprefix(_USES_PREFIX).split(",")
    ]
    all_deps = [
        step for dep in direct_deps for step in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))


def has_sql(name: str) -> bool:
    """Return whether the job has a reference query."""
    return name in _load_statements()


def build_job_sql(name: str) -> str:
    """Build a job's reference query, which reads from views named after the source tables."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_statements()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def corrected_answers_sql(
    prices: str = "true", payroll: str = "true", price_revisions: str = "true"
) -> str:
    """Build the reference query for an edition's answers, filtering each feed by its predicate."""
    return f"""
        WITH corrected AS (
            WITH prices AS (FROM main.prices WHERE {prices}),
            price_revisions AS (FROM main.price_revisions WHERE {price_revisions})
            FROM ({build_job_sql("current_prices")})),
        prices AS (FROM corrected),
        payroll AS (SELECT DISTINCT * FROM main.payroll WHERE {payroll})
        FROM ({build_job_sql("answer_from_stored_tables")})"""
