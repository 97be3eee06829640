"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last return the ``documents`` schema and ignore extra columns. Every stage accepts
empty input, and texts are never truncated, regardless of length. This module is part of
``wagebasket.llm``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wagebasket.llm.columns import WORD_PATTERN
from wagebasket.llm.jobs import (
    SOURCE_WEIGHTS,
    TABLES,
    judge_quality_with_labels,
    build_packed_pieces,
    read_table,
)
from wagebasket.llm.line_runs import remove_repeated_runs, get_original_texts
from wagebasket.llm.mixing import mix_sources
from wagebasket.llm.near_duplicates import drop_near_duplicates
from wagebasket.llm.stage_folder import StageFolder
from wagebasket.session import build_session
from wagebasket.sources.scratch import materialize

DOCUMENT_COLUMNS = TABLES["documents"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, short, repetitive or unlike the trusted documents.

    Duplicate rows are kept or dropped together and are not deduplicated.
    """
    scored_df = judge_quality_with_labels(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter("kept").select(*DOCUMENT_COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line runs, and drop documents this leaves with no words.

    ``n_chars`` is recomputed for shortened documents. Other rows, including null texts, are unchanged.
    No minimum length applies to the remaining text. Duplicate rows are shortened identically.
    """
    is_shortened = col("n_removed_lines") > 0
    return (
        remove_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
        .filter(~is_shortened | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_shortened, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Rows with a null ID or no words are not clustered. Line deduplication reduces a near duplicate
    to its edited lines, which no longer resemble the full document. Shortened documents are
    therefore matched on both their remaining text and their original text in ``documents``.
    """
    original_texts = get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), original_texts)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, preserving their IDs.

    Documents with no words are dropped, null is treated as a regular source, and duplicate rows
    are sampled together.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS).documents.select(
        *DOCUMENT_COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each piece with its token IDs.

    Duplicate rows are included, and null texts are treated as empty.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Run all stages like ``run``, checkpointing each result in ``folder`` under the stage name.

    A rerun after an interruption computes only the unfinished stages. Raises an error if
    ``documents`` or ``labels`` have changed since the earlier run.
    """
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")]
    checkpoints = StageFolder(spark, folder, input_paths)
    results = {}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = results[name] = checkpoints.result(
            name, partial(stage, spark, docs, sf_dir)
        )
    return results


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many rows each stage gave."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a table per stage"
    )
    args = parser.parse_args(arguments)
    for name, df in run_with_checkpoints(
        build_session(), args.data, args.output
    ).items():
        print(f"{name}\t{df.count()}")


if __name__ == "__main__":
    main()
