"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_SCHEMA_CONVERTER = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)


class Folder:
    """A directory on HDFS, an object store or a local disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._files.makeQualified(self._at("")).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def has_folder(self, name: str) -> bool:
        """Return whether a subdirectory with this name exists."""
        return (
            self.has(name) and self._files.getFileStatus(self._at(name)).isDirectory()
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        return sorted(self.each_name(subdir))

    def each_name(self, subdir: str = "") -> Iterator[str]:
        """Yield the entry names that Spark does not hide, unsorted. Suits large directories."""
        if self.has_folder(subdir):
            entries = self._files.listStatus(self._at(subdir))
            names = (entry.getPath().getName() for entry in entries)
            yield from (name for name in names if not name.startswith((".", "_")))

    def parquet_schema(self, name: str) -> StructType | None:
        """Return the schema of a Parquet file or of any one in a directory; None if there is none.

        Reads the footer directly, because Spark's schema inference would launch a job.
        """
        if not self.has(name) or self.has_folder(name):
            schemas = (
                self.parquet_schema(f"{name}/{entry}") for entry in self.each_name(name)
            )
            return next(filter(None, schemas), None)
        jvm = self._spark._jvm
        sql_conf = self._spark._jsparkSession.sessionState().conf()
        input_file_cls = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
        options_cls = getattr(jvm, "org.apache.parquet.HadoopReadOptions")
        reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        hadoop_conf = self._files.getConf()
        file = input_file_cls.fromPath(self._at(name), hadoop_conf)
        with closing(
            reader_cls.open(file, options_cls.builder(hadoop_conf).build())
        ) as reader:
            file_schema = reader.getFileMetaData().getSchema()
        spark_schema = getattr(jvm, _SCHEMA_CONVERTER)(sql_conf).convert(file_schema)
        return StructType.fromJson(json.loads(spark_schema.json()))

    def create(self, subdir: str = "") -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._at(subdir))

    def create_temporary(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def draft_name(self) -> str:
        """Return a unique hidden name for staging output before it is moved into place."""
        return f".draft-{uuid.uuid4().hex}"

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self._files.mkdirs(self._at(target).getParent())
        if self.has(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"Could not move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_name = self.draft_name()
        with closing(self._files.create(self._at(staging_name))) as stream:
            stream.write(text.encode())
        self.move(staging_name, name)
