"""Helpers for building small test corpora with edge cases. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from wagebasket.llm.jobs import TABLES, crosscheck_sql

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's  THE end,of\r\nit.\n\n  Étoile \xa0 x\u2003y \u0301e 世界 🙂, ΟΔΟΣ. \x00 <|endoftext|> ",
    "\n\n\n",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "the an er in on re st ing tion ou ly be ca mo di".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark, rows: list, schema: str = DOCUMENTS_SCHEMA, clashing: str = ""
) -> DataFrame:
    """Create a DataFrame with at most three partitions.

    Each name in ``clashing`` adds a column with the literal "mine", to test column name collisions.
    """
    extra_columns = {name: lit("mine") for name in clashing.split()}
    return spark.createDataFrame(rows, schema).coalesce(3).withColumns(extra_columns)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def token_ids(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_job_matches_sql(spark: SparkSession, job, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.execute(crosscheck_sql()[job.__name__])
        result_df = job(spark, data_dir)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df.collect(), expected.fetchall())
