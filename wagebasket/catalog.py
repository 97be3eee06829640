"""Job registry. A job builds a result DataFrame from a directory of source tables."""

from __future__ import annotations

import functools
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from wagebasket.functions.text import quoted

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "wagebasket.plans.study",
    "wagebasket.plans.steps",
    "wagebasket.plans.publishing",
    "wagebasket.plans.quality",
    "wagebasket.plans.upkeep",
    "wagebasket.plans.wages",
    "wagebasket.plans.prices",
    "wagebasket.plans.models",
    "wagebasket.streaming",
)


def cast_decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that charts and notebooks expect."""
    return df.selectExpr(
        *(
            (
                f"CAST({quoted(field.name)} AS DOUBLE) AS {quoted(field.name)}"
                if isinstance(field.dataType, DecimalType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def job(build: Job) -> Job:
    """Mark a function that takes ``(spark, data_dir)`` as a job.

    Amounts remain exact decimals in all calculations and stored tables. They are cast to double
    only here, in the DataFrame that the job returns.
    """

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        return cast_decimals_to_doubles(build(*args, **kwargs))

    wrapper.is_job = True
    return wrapper


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    modules = [importlib.import_module(f"{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "is_job", False)
    }
