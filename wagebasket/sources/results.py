"""Full-refresh results, stored in plain directories that any tool can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagebasket.sources.files import Folder


class ResultFolder:
    """The warehouse directory ``name``, holding only the Parquet files of a single result.

    New data is written to a staging directory and then moved into place, so a failed write leaves
    the previous result intact. Replaced results are archived under ``_replaced``, not deleted.
    """

    file_format: ClassVar[str] = "parquet"
    write_options: ClassVar[dict[str, object]] = {}
    read_options: ClassVar[dict[str, object]] = {}

    def __init__(self, spark: SparkSession, warehouse: str, name: str) -> None:
        self._spark = spark
        self._warehouse = Folder(spark, warehouse)
        self._name = name
        self._schema: StructType | None = None
        self.path = f"{self._warehouse.path}/{name}"

    def replace(self, df: DataFrame) -> ResultFolder:
        """Replace the directory's contents with ``df``."""
        self.replace_by(
            df.write.format(self.file_format).options(**self.write_options).save
        )
        self._schema = df.schema
        return self

    def replace_by(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new staging path, then replace the directory with its output."""
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        write_fn(f"{self._warehouse.path}/{staging_dir}")
        self.set_aside()
        self._warehouse.move(staging_dir, self._name)

    def set_aside(self) -> None:
        """Archive the current result, if any, by moving it under ``_replaced``."""
        if self._warehouse.has(self._name):
            self._warehouse.move(
                self._name, f"_replaced/{self._name}/{uuid.uuid4().hex}"
            )

    def read(self) -> DataFrame:
        """Read the current result. The DataFrame is valid only until the result is replaced."""
        if not self._warehouse.has(self._name):
            raise FileNotFoundError(
                f"No table has been stored in {self.path}; build it first"
            )
        return self._spark.read.load(
            self.path, self.file_format, self._schema, **self.read_options
        )

    def folders(self) -> list[str]:
        """Return the current data directory as a single-item list."""
        return [self.path]

    def unused_folders(self) -> list[str]:
        """Return the directories of archived results, which are safe to delete at any time."""
        archive = f"_replaced/{self._name}"
        return [
            f"{self._warehouse.path}/{archive}/{name}"
            for name in self._warehouse.names(archive)
        ]


class CsvExport(ResultFolder):
    """A CSV export for spreadsheets: UTF-8, comma-separated, with a header row in every file.

    Leading and trailing whitespace, commas, quotes and line breaks are preserved. Null is written
    as an empty field, and the empty string as a pair of quotes. Column types are preserved when
    reading through the instance that wrote the data.
    """

    file_format = "csv"
    write_options = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Spark reads a quoted empty string as null unless nullValue is set to something else.
    read_options = {**write_options, "multiLine": True, "nullValue": "\uffff"}
