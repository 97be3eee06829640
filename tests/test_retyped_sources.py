"""Job results do not depend on source column types, name casing or column order."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql
from wagebasket.catalog import all_jobs
from wagebasket.crosscheck import has_sql


def retyped(column_name: str, column: pa.ChunkedArray) -> pa.ChunkedArray:
    if column_name == "value":
        # A double holds 15 significant digits, so larger amounts would lose precision.
        fits_in_double = all(
            abs(amount) < 10**13 for amount in column.drop_null().to_pylist()
        )
        return column.cast(pa.string()).cast(
            pa.float64() if fits_in_double else pa.decimal128(38, 10)
        )
    if pa.types.is_date(column.type) or pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC"))
    return column.cast(pa.int64()) if pa.types.is_integer(column.type) else column


@pytest.fixture(scope="module")
def retyped_dir(awkward_dir, tmp_path_factory) -> str:
    """Write edge-case tables with recast numbers, UTC timestamps and reversed uppercase columns."""
    output_dir = tmp_path_factory.mktemp("retyped")
    for file in Path(awkward_dir).glob("*.parquet"):
        table = pq.read_table(file)
        columns = {
            name.upper(): retyped(name, table[name])
            for name in table.column_names[::-1]
        }
        pq.write_table(pa.table(columns), output_dir / file.name)
    return str(output_dir)


def test_jobs_on_retyped_sources_match_reference_sql_on_original_sources(
    spark, subtests, awkward_dir, retyped_dir
):
    def check_job(name, job):
        assert_matches_sql(job(spark, retyped_dir), name, awkward_dir)

    jobs_with_sql = {name: job for name, job in all_jobs().items() if has_sql(name)}
    with ThreadPoolExecutor(8) as pool:
        futures = {
            name: pool.submit(check_job, name, job)
            for name, job in jobs_with_sql.items()
        }
    for name, future in futures.items():
        with subtests.test(name):
            future.result()
