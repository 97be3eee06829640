"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wagebasket.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@lru_cache(maxsize=16)
def _get_session_dir(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).create_temporary("wagebasket")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory that is deleted on application exit."""
    return f"{_get_session_dir(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to scratch storage."""
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("figure")))
    return materialized_df, observation.get["figure"]
