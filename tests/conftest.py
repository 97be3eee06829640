from __future__ import annotations

import os

import pytest

from tests.tables import (
    make_edge_case_tables,
    category,
    industry,
    write_rows,
    write_tables,
)
from wagebasket.session import build_session
from wagebasket.sources import Sources, Warehouse
from wagebasket.sources.schemas import SOURCE_COLUMNS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs hundreds of queries too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    """Return a factory that builds ``Sources`` from rows by table name; other tables are empty."""
    return lambda **tables: Sources(
        spark, write_tables(tmp_path_factory.mktemp("sources"), **tables)
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a named Parquet file per table and returns the source root."""

    def write_batch(batch_name: str, **tables) -> str:
        for table, rows in tables.items():
            write_rows(
                tmp_path / "da ta" / f"{table}.parquet" / f"{batch_name}.parquet",
                table,
                rows,
            )
        return str(tmp_path / "da ta")

    lookups = {
        "categories": [category(1, "Salt")],
        "industries": [industry("A", "Mill")],
    }
    write_batch(
        "lookups", **{table: lookups.get(table, []) for table in SOURCE_COLUMNS}
    )
    return write_batch


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
