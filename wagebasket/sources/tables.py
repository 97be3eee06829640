"""Source table readers and temporary views."""

from __future__ import annotations

import re
import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagebasket.sources.adapting import (
    SchemaError,
    build_cast_expressions,
    find_schema_errors,
)
from wagebasket.sources.files import Folder
from wagebasket.sources.schemas import STUDY_COLUMNS, YEAR_COLUMNS, get_schema_ddl

_VIEW_LOCK = threading.Lock()
_GLOB_METACHARACTERS = re.compile(r"[*?\[\]{}\\]")


@dataclass(frozen=True)
class Sources:
    """Reader for the source tables.

    ``data_dir`` is either a directory with one ``<table>.parquet`` file or directory per table, or
    ``catalog:<database>`` to read tables or views with those names from a Spark catalog.

    A table directory contains files with a single schema, partition directories, or one
    subdirectory per *export*. Each export may have its own schema.
    """

    spark: SparkSession
    data_dir: str

    def read(self, table: str) -> DataFrame:
        """Read a table, conformed to its declared schema (see ``adapting``). Launches no job."""
        return self._adapted(table.lower())

    def in_cents(self, table: str) -> DataFrame:
        """Read a table with amounts at two decimal places. Any loss of precision is an error."""
        df = self.read(table)
        return df.selectExpr(*build_cast_expressions(df.schema, table, in_cents=True))

    def stream(
        self,
        table: str,
        sample_path: str | None,
        files_per_batch: int | None = None,
        partition_columns: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a table as a file stream, with amounts at two decimal places.

        Files must match the schema of ``sample_path``, or the declared schema if it is None.
        ``partition_columns`` maps any additional partition columns to their types.
        """
        table_path = self.location(table)
        extra_columns = partition_columns or {}
        schema = self._file_schema(table, sample_path)
        for column in extra_columns.keys() - schema.names:
            schema.add(column, extra_columns[column])
        # By default, Spark ignores files more than a week older than the newest one.
        options = {
            "recursiveFileLookup": not self._is_divided(table_path),
            "maxFileAge": "36500d",
        }
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        df = self.spark.readStream.schema(schema).options(**options).parquet(table_path)
        return df.selectExpr(
            *build_cast_expressions(schema, table, in_cents=True), *extra_columns
        )

    def read_files(self, table: str, uris: Sequence[str]) -> DataFrame:
        """Batch-read files that share one schema, applying the same casts as ``stream``."""
        paths = [unquote(uri) for uri in uris]
        table_path = self.location(table)
        schema = self._file_schema(table, paths[0] if paths else None)
        reader = self.spark.read.schema(schema)
        if paths and self._is_divided(table_path):
            reader = reader.option("basePath", table_path)
        df = reader.parquet(
            *(_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in paths)
        )
        return df.selectExpr(*build_cast_expressions(schema, table, in_cents=True))

    def files(self, table: str) -> DataFrame:
        """List each file's ``path``, ``length`` and ``changed_at`` without opening it."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        files_df = reader.load(self.location(table), "binaryFile")
        return files_df.selectExpr("path", "length", "modificationTime AS changed_at")

    def with_extra(self, table: str) -> DataFrame:
        """Union ``categories`` or ``prices`` with the rows for manually entered food codes.

        If a manually entered code also appears in ``categories``, that row takes precedence.
        """
        base_df = self.read(table)
        extra_df = self.read(f"extra_{table}")
        if table == "categories":
            extra_df = extra_df.join(base_df, "code", "left_anti")
        return base_df.unionByName(extra_df)

    def check(self, required_columns: Mapping[str, Iterable[str]]) -> None:
        """Raise a single ``SchemaError`` listing any missing or incompatible required columns."""
        self._refuse(
            error
            for table, columns in required_columns.items()
            for error in _collect_schema_errors(
                self._parts(table), table, tuple(columns)
            )
        )

    def stored_years(self, table: str) -> set[int] | None:
        """List partition years without opening any files; None if not partitioned by year."""
        column = YEAR_COLUMNS[table]
        if self.database:
            labels = [label.lower() for label, _ in self._description(table)]
            if ("# partition information", column) not in zip(labels, labels[2:]):
                return None
            partitions = self.spark.sql(
                f"SHOW PARTITIONS {self.database}.{table}"
            ).collect()
            partition_names = [path.partition("/")[0] for (path,) in partitions]
        elif self._any_entry(table).lower().startswith(f"{column}="):
            partition_names = self._folder.names(f"{table}.parquet")
        else:
            return None
        years = (name.partition("=")[2] for name in partition_names)
        return {int(year) for year in years if year.lstrip("-").isdigit()}

    def is_plain_parquet(self, table: str) -> bool:
        """Return whether a table is backed directly by its Parquet ``files``, unlike a view."""
        provider = (
            dict(self._description(table)).get("Provider")
            if self.database
            else "parquet"
        )
        return (provider or "").lower() == "parquet"

    def location(self, table: str) -> str:
        """Return the path of a table's file or directory."""
        if not self.database:
            return f"{self.data_dir}/{table}.parquet"
        metadata = dict(self._description(table))
        if "Location" not in metadata:
            raise ValueError(
                f"{self.database}.{table} is not made of files that could be followed"
            )
        return metadata["Location"]

    @property
    def database(self) -> str | None:
        """The database name for catalog sources, or None for path-based sources."""
        scheme, _, name = str(self.data_dir).partition(":")
        return name if scheme == "catalog" else None

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.data_dir)

    def _file_schema(self, table: str, sample_path: str | None) -> StructType:
        schema = declared_schema = StructType.fromDDL(get_schema_ddl(table))
        if sample_path:
            parent, _, name = sample_path.rpartition("/")
            partition_fields = [
                field
                for field in declared_schema
                if f"/{field.name}=" in sample_path.lower()
            ]
            schema = StructType(
                [*Folder(self.spark, parent).parquet_schema(name), *partition_fields]
            )
        self._refuse(find_schema_errors(schema, table, STUDY_COLUMNS.get(table, ())))
        return schema

    def _is_divided(self, table_path: str) -> bool:
        folder = Folder(self.spark, table_path)
        return folder.has_folder("") and "=" in next(folder.each_name(), "=")

    def _any_entry(self, table: str) -> str:
        return next(self._folder.each_name(f"{table}.parquet"), "")

    def _typical_year(self, table: str) -> str:
        """Return the year partition most likely to be read anyway, or an empty string if none."""
        table_years = self.stored_years(table) if table in YEAR_COLUMNS else None
        if not table_years:
            return ""
        years = sorted(
            table_years.intersection(
                *filter(None, map(self.stored_years, YEAR_COLUMNS))
            )
            or table_years
        )
        return f"{self._any_entry(table).partition('=')[0]}={years[len(years) // 2]}"

    def _description(self, table: str) -> list[tuple[str, str]]:
        rows = self.spark.sql(f"DESCRIBE EXTENDED {self.database}.{table}").collect()
        return [(label, value) for label, value, _ in rows]

    def _parts(self, table: str) -> dict[str, DataFrame]:
        """Return one raw DataFrame per distinct schema, keyed by the first export that has it."""
        if self.database:
            return {"": self.spark.table(f"{self.database}.{table}")}
        folder = self._folder
        name = f"{table}.parquet"
        entry = self._any_entry(table)
        has_exports = (
            entry and "=" not in entry and folder.has_folder(f"{name}/{entry}")
        )
        exports_by_schema = defaultdict(list)
        for export in folder.names(name) if has_exports else [""]:
            file_schema = folder.parquet_schema(
                f"{name}/{export or self._typical_year(table)}"
            )
            file_schema = file_schema or folder.parquet_schema(f"{name}/{export}")
            exports_by_schema[
                file_schema or StructType.fromDDL(get_schema_ddl(table))
            ].append(export)
        return {
            exports[0]: self.spark.read.schema(schema).parquet(
                *(f"{folder.path}/{name}/{export}".rstrip("/") for export in exports)
            )
            for schema, exports in exports_by_schema.items()
        }

    def _adapted(self, table: str, *extra_exprs: str) -> DataFrame:
        raw_dfs = self._parts(table)
        self._refuse(
            _collect_schema_errors(raw_dfs, table, STUDY_COLUMNS.get(table, ()))
        )
        cast_dfs = (
            df.selectExpr(*build_cast_expressions(df.schema, table), *extra_exprs)
            for df in raw_dfs.values()
        )
        return reduce(DataFrame.union, cast_dfs)

    def _refuse(self, errors: Iterable[str]) -> None:
        if message := "; ".join(errors):
            raise SchemaError(f"Unusable sources in {self.data_dir}: {message}")

    @property
    def prices(self) -> DataFrame:
        """Observed retail prices. Rows with the same ``price_id`` are duplicates."""
        return self.read("prices")

    @property
    def prices_by_year(self) -> DataFrame:
        """``prices``, including the ``year_id`` column if the table is partitioned by it."""
        extra_exprs = (
            [] if self.stored_years("prices") is None else ["int(year_id) AS year_id"]
        )
        return self._adapted("prices", *extra_exprs)

    @property
    def categories(self) -> DataFrame:
        """Unique food codes with their names and package sizes."""
        return self.read("categories")

    @property
    def payroll(self) -> DataFrame:
        """Quarterly wage and headcount figures."""
        return self.read("payroll")

    @property
    def industries(self) -> DataFrame:
        """Unique industry codes with their names."""
        return self.read("industries")

    @property
    def economies(self) -> DataFrame:
        """GDP and population by country and year. May contain duplicate or conflicting rows."""
        return self.read("economies")

    @property
    def countries(self) -> DataFrame:
        """Unique countries with their continents."""
        return self.read("countries")

    @property
    def price_revisions(self) -> DataFrame:
        """Later corrections to ``prices``."""
        return self.read("price_revisions")


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    with _VIEW_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


def _collect_schema_errors(
    raw_dfs: Mapping[str, DataFrame], table: str, columns: tuple[str, ...]
) -> list[str]:
    return [
        f"{error} in {export}" if export else error
        for export, df in raw_dfs.items()
        for error in find_schema_errors(df.schema, table, columns)
    ]
