"""Incrementally refresh the stored primary table by recomputing only the years that changed.

A year's rows depend only on that year's prices and payroll and on the two lookup tables. The table
properties therefore hold a *fingerprint* of the files behind each *input*: a lookup table, one year
partition of a fact table, or an entire unpartitioned fact table. Unlike a streaming file source,
this also detects files that were modified in place or deleted.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, regexp_extract

from wagebasket.operators.rows import stack
from wagebasket.plans.study import panel
from wagebasket.plans.study.pairs import SERIES_KEYS
from wagebasket.sources import Buckets, Database, Sources
from wagebasket.sources.schemas import YEAR_COLUMNS

TABLE, FOLDER = "primary_table", "primary"

_FINGERPRINT_PREFIX = "built_from."


def store_bucketed_panel(
    database: Database, rows: DataFrame, stamps: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite ``primary_table``, bucketed by series and sorted by year, one file per core."""
    buckets = Buckets(
        database.spark.sparkContext.defaultParallelism, SERIES_KEYS, ["year_id"]
    )
    properties = {
        _FINGERPRINT_PREFIX + key: fingerprint
        for key, fingerprint in (stamps or {}).items()
    }
    return database.store(
        TABLE, rows, buckets=buckets, folder=FOLDER, properties=properties
    )


def refresh_panel(database: Database, sources: Sources) -> DataFrame:
    """Refresh ``primary_table`` to match a full rebuild, and return it.

    If all fingerprints match, no source rows are read and nothing is written. If only year
    partitions of fact tables changed, the other years are reused from the stored table. Any other
    change, or a table without fingerprints, triggers a full rebuild. Rows and fingerprints are
    replaced together, so an interrupted refresh is safe to retry. Fingerprints are computed first,
    so a file that arrives during a refresh marks its year as stale for the next run.
    """
    fingerprints = compute_source_fingerprints(sources)
    stale_years = find_stale_years(read_stored_fingerprints(database), fingerprints)
    if stale_years == []:
        return database.read(TABLE)
    if sources.database:
        for table in panel.PANEL_SOURCES:
            database.spark.catalog.refreshTable(f"{sources.database}.{table}")
    if stale_years is None:
        return store_bucketed_panel(database, panel.read_panel(sources), fingerprints)
    is_stale = col("year_id").isin(stale_years)
    prices, payroll = (
        fact_df.filter(is_stale) for fact_df in panel.read_comparable_facts(sources)
    )
    recomputed_df = panel.build_panel(
        prices, sources.categories, payroll, sources.industries
    )
    unchanged_df = database.read(TABLE).filter(~is_stale)
    return store_bucketed_panel(
        database, stack(recomputed_df, unchanged_df), fingerprints
    )


def find_stale_years(
    stored_fingerprints: Mapping[str, str], stamps: Mapping[str, str]
) -> list[int] | None:
    """Return the years with added, removed or changed inputs, or None if all years are affected."""
    changed_keys = {key for key, _ in stored_fingerprints.items() ^ stamps.items()}
    years = {key.partition(".")[2] for key in changed_keys}
    return None if "" in years else sorted(map(int, years))


def read_stored_fingerprints(database: Database) -> dict[str, str]:
    """Read the stored table's fingerprints, regardless of which application wrote it."""
    if not database.can_attach(FOLDER):
        return {}
    database.attach(TABLE, FOLDER)
    properties = database.properties(TABLE).items()
    return {
        key.removeprefix(_FINGERPRINT_PREFIX): fingerprint
        for key, fingerprint in properties
        if key.startswith(_FINGERPRINT_PREFIX)
    }


def compute_source_fingerprints(sources: Sources) -> dict[str, str]:
    """Hash each input's file paths, sizes and modification times, under keys like ``prices.2020``.

    No files are opened. A view or non-Parquet table can change without its files changing, so it
    gets a new fingerprint on every call and is always stale. Partitions without a year contribute
    nothing to the table and are ignored.
    """
    random_fingerprint = uuid.uuid4().hex
    fingerprints = {
        "definition": str(
            zlib.crc32(panel.build_panel_query(*panel.PANEL_SOURCES).encode())
        )
    }
    file_listings = []
    for table in panel.PANEL_SOURCES:
        years = sources.stored_years(table) if table in YEAR_COLUMNS else None
        if years is None:
            input_keys, key_expr = [table], lit(table)
        else:
            input_keys = [f"{table}.{year}" for year in years]
            partition_year = regexp_extract(
                "path", rf"(?i).*/{YEAR_COLUMNS[table]}=(-?\d+)/", 1
            )
            key_expr = concat(
                lit(f"{table}."), partition_year.try_cast("int").cast("string")
            )
        fingerprints |= dict.fromkeys(input_keys, random_fingerprint)
        if sources.is_plain_parquet(table):
            file_listings.append(sources.files(table).withColumn("part", key_expr))
    if file_listings:
        digest = expr(
            "string(sum(CAST(xxhash64(path, length, changed_at) AS DECIMAL(38))))"
        )
        tracked_files = stack(*file_listings).filter(
            col("part").isin(list(fingerprints))
        )
        fingerprints |= dict(tracked_files.groupBy("part").agg(digest).collect())
    return fingerprints
