"""Executor-side file I/O for formats that Spark has no writer for.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of
one attempt per task to the ``manifest`` table, and readers open only the files listed there. Failed
or speculative attempts can leave orphaned files, but never cause missing or duplicate records.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from wagebasket.sources.files import Folder


def prepare_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return the URI that tasks use to access it."""
    folder = Folder(spark, path)
    folder.create()
    return folder.address()


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks and commit their manifest. Fails if a manifest already exists."""
    files.write.parquet(f"{folder}/manifest")
    return files.sparkSession.read.schema(files.schema).parquet(f"{folder}/manifest")


def read_manifest(
    spark: SparkSession, folder: str, schema: str
) -> tuple[DataFrame, str]:
    """Return a folder's manifest and the URI that tasks use to access the folder."""
    return (
        spark.read.schema(schema).parquet(f"{folder}/manifest"),
        Folder(spark, folder).address(),
    )


def new_file_name(task: int, part: int, suffix: str) -> str:
    """Generate a file name that sorts by task and part and is unique across attempts."""
    return f"part-{task:06d}-{part:04d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing from within a task."""
    filesystem, folder = _resolve_filesystem(uri)
    return filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads from within a task."""
    filesystem, folder = _resolve_filesystem(uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
