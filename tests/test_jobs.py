"""Tests for each job against its independent reference SQL, on typical, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, run_sql
from tests.tables import make_degenerate_tables, write_tables
from wagebasket.catalog import JOB_PACKAGES, all_jobs
from wagebasket.crosscheck import has_sql, build_job_sql
from wagebasket.operators import joins, skew

SLICED_OR_SALTED_JOBS = (
    "compare_fits_all_countries",
    "excluded_observations",
    "foods_outpacing_industry",
    "median_annual_prices",
    "monthly_food_inflation",
    "price_outliers",
    "price_revisions_merge",
    "regional_price_changes",
    "series_gdp_sensitivity",
    "stream_price_jumps",
    "stream_purchasing_power",
    "stream_revised_prices",
    "stream_wage_declines",
    "wage_rank_changes",
)


def list_package_jobs(package: str) -> list[str]:
    return [
        name for name, job in all_jobs().items() if job.__module__ == f"{package}.jobs"
    ]


def check_jobs(subtests, job_names, check) -> None:
    """Run `check` on the jobs concurrently, since query planning dominates small jobs."""
    assert job_names
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(check, name, all_jobs()[name]) for name in job_names
        }
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


@pytest.mark.parametrize("package", JOB_PACKAGES)
def test_results_match_reference_sql(spark, subtests, data_dir, package):
    def check(name, job):
        if has_sql(name):
            assert_matches_sql(job(spark, data_dir), name, data_dir)

    check_jobs(subtests, list_package_jobs(package), check)


@pytest.mark.parametrize("package", JOB_PACKAGES)
def test_empty_sources_give_empty_results_or_zero_counts(
    spark, subtests, empty_dir, package
):
    def check(name, job):
        result_df = job(spark, empty_dir)
        if has_sql(name):
            assert_matches_sql(result_df, name, empty_dir)
        else:
            assert result_df.collect() == []

    check_jobs(subtests, list_package_jobs(package), check)


def test_ties_and_degenerate_fits_match_reference_sql(spark, subtests, tmp_path):
    def check(name, job):
        assert_matches_sql(job(spark, degenerate_dir), name, degenerate_dir)

    degenerate_dir = write_tables(tmp_path, **make_degenerate_tables())
    ranking_jobs = [
        "compare_fits",
        "slowest_rising_food",
        "study_answers",
        "price_movers_by_year",
    ]
    check_jobs(
        subtests,
        [*ranking_jobs, *filter(has_sql, list_package_jobs("wagebasket.plans.models"))],
        check,
    )


def test_skew_handling_and_shuffle_joins_match_reference_sql(
    spark, subtests, awkward_dir, monkeypatch
):
    def check(name, job):
        assert_matches_sql(job(session, awkward_dir), name, awkward_dir)

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_GATHERED_ROWS", 100)
    check_jobs(subtests, SLICED_OR_SALTED_JOBS, check)


def test_job_docs_list_every_description_and_output_column(spark, subtests, empty_dir):
    def check(name, job):
        if has_sql(name):
            columns, _ = run_sql(build_job_sql(name), empty_dir)
        else:
            columns = job(spark, empty_dir).columns
        assert f"| `{name}` | {job.__doc__} | {', '.join(columns)} |" in doc_lines

    doc_lines = (
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8").splitlines()
    )
    check_jobs(subtests, all_jobs(), check)
