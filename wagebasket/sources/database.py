"""Tables and views registered in the Spark catalog for SQL users and other sessions."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from wagebasket.functions.text import sql_literal, quoted
from wagebasket.sources.files import Folder
from wagebasket.sources.warehouse import Warehouse

# Metadata needed to register a table, stored in its directory. Parquet readers ignore this file.
_DEFINITION_FILE = "_definition.json"


class Buckets(NamedTuple):
    """Bucketing spec: ``count`` buckets hashed by ``keys`` and sorted by ``keys`` and ``order``."""

    count: int
    keys: Sequence[str]
    order: Sequence[str] = ()


class Database:
    """A catalog database backed by warehouse directories, named after the warehouse by default.

    Tables are external, so replacing one deletes no files. Names are case-insensitive. Catalog
    entries are permanent with a metastore and otherwise last until the application ends. A later
    application can register a table again with ``attach``.
    """

    def __init__(self, warehouse: Warehouse, name: str | None = None) -> None:
        self.spark = warehouse.spark
        # Qualify the path, since the catalog resolves relative paths against its own directory.
        self.warehouse = Warehouse(
            self.spark, Folder(self.spark, warehouse.path).address()
        )
        self.name = name or re.sub(
            r"(?a)\W", "_", self.warehouse.path.rpartition("/")[2]
        )
        location = sql_literal(f"{self.warehouse.path}/_managed")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table or view, picking up changes made by other sessions."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view. Only the query text is stored, and no data is read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def store(
        self,
        name: str,
        df: DataFrame,
        divided_by: str | None = None,
        buckets: Buckets | None = None,
        folder: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or replace a table in the warehouse directory ``folder`` (default: ``name``).

        The data is fully staged before it replaces the table, so ``df`` may read from the table
        itself, and a failed write leaves the table unchanged.
        """
        self._refuse_to_replace(name)
        writer = _build_writer(df, divided_by, buckets)
        staging_table = self.qualified(f"draft_{uuid.uuid4().hex}")

        def write_staging_table(path: str) -> None:
            # Spark only supports bucketed writes to a named table.
            writer.saveAsTable(staging_table, "parquet", path=path)
            definition = {
                "schema": self.spark.table(staging_table).schema.jsonValue(),
                "divided_by": divided_by,
                "buckets": buckets and buckets._asdict(),
                "properties": dict(properties or {}),
            }
            Folder(self.spark, path).write_text(
                _DEFINITION_FILE, json.dumps(definition)
            )

        try:
            self.warehouse.result(folder or name).replace_by(write_staging_table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        return self.attach(name, folder)

    def can_attach(self, folder: str) -> bool:
        """Return whether this warehouse directory contains a table written by ``store``."""
        return Folder(self.spark, self.warehouse.path).has(
            f"{folder}/{_DEFINITION_FILE}"
        )

    def attach(self, name: str, folder: str | None = None) -> DataFrame:
        """Register a table stored by any application, with its partitions, buckets and sort order.

        No data is read or copied. This also works if the warehouse has since been moved.
        """
        table_dir = Folder(self.spark, self.warehouse.result(folder or name).path)
        if not self.can_attach(folder or name):
            raise FileNotFoundError(
                f"No table has been published in {table_dir.path}; publish it first"
            )
        self._refuse_to_replace(name)
        table = self.qualified(name)
        definition = json.loads(table_dir.read_text(_DEFINITION_FILE))
        clauses = _build_table_clauses(**definition)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} {clauses} LOCATION {sql_literal(table_dir.path)}"
        )
        if definition["divided_by"]:
            self.spark.catalog.recoverPartitions(table)
        return self.read(name)

    def properties(self, name: str) -> dict[str, str]:
        """Return a table's properties, as listed by ``SHOW TBLPROPERTIES``."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )

    def append(self, name: str, df: DataFrame, divided_by: str | None = None) -> None:
        """Append rows to a table. Column names and types must match, to avoid lossy casts."""
        target_df = self.read(name)
        if sorted(df.dtypes) != sorted(target_df.dtypes):
            raise ValueError(
                f"{self.name}.{name} holds {target_df.dtypes}, not {df.dtypes}"
            )
        output_df = df.hint("rebalance", divided_by) if divided_by else df
        output_df.select(*target_df.columns).write.insertInto(self.qualified(name))

    def _refuse_to_replace(self, name: str) -> None:
        """Raise if ``name`` is a view or managed table. Dropping the latter deletes its files."""
        catalog = self.spark.catalog
        table = self.qualified(name)
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.name}.{name} is a view or a managed table; use another name"
            )


def _build_table_clauses(
    schema: dict,
    divided_by: str | None,
    buckets: dict | None,
    properties: dict[str, str],
) -> str:
    clauses = [f"({StructType.fromJson(schema).toDDL()}) USING parquet"]
    if divided_by:
        clauses.append(f"PARTITIONED BY ({quoted(divided_by)})")
    if buckets:
        count, keys, order = Buckets(**buckets)
        clauses.append(f"CLUSTERED BY ({', '.join(map(quoted, keys))})")
        clauses.append(
            f"SORTED BY ({', '.join(map(quoted, keys + order))}) INTO {count:d} BUCKETS"
        )
    if properties:
        settings = (
            f"{sql_literal(key)} = {sql_literal(value)}"
            for key, value in properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(settings)})")
    return " ".join(clauses)


def _build_writer(
    df: DataFrame, divided_by: str | None, buckets: Buckets | None
) -> DataFrameWriter:
    if divided_by and buckets:
        raise ValueError("A table is either divided or bucketed")
    if divided_by:
        return df.hint("rebalance", divided_by).write.partitionBy(divided_by)
    if buckets:
        writer = df.repartition(buckets.count, *buckets.keys).write
        return writer.bucketBy(buckets.count, *buckets.keys).sortBy(
            *buckets.keys, *buckets.order
        )
    return df.write
