"""Apply revisions (upserts and deletes) to price observations.

An original observation and each of its valid revisions are *versions*: a ``price_id``, its full
state and a revision timestamp. The latest version wins, with ties broken by the highest
``revision_id``. Originals have no revision timestamp or ID, so any revision supersedes them.
Deletes are kept as tombstones, so a late-arriving older revision cannot restore the observation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wagebasket.functions.arithmetic import rounded_mean
from wagebasket.operators.aggregates import (
    merge_totals,
    deduplicate_by_key,
    sum_totals_by_name,
)
from wagebasket.operators.joins import broadcast_if_small, filter_by_keys
from wagebasket.operators.key_ranges import compute_covering_ranges, in_ranges
from wagebasket.operators.repeats import DuplicateCandidates
from wagebasket.operators.rows import filter_not_null, stack, union_with_label
from wagebasket.plans.study.observations import with_price_year, filter_named_foods
from wagebasket.session import run_concurrently
from wagebasket.sources import Sources, Warehouse, materialize
from wagebasket.sources.schemas import SOURCE_COLUMNS, get_schema_ddl
from wagebasket.streaming.live import LiveResult

STATE_COLUMNS = ("category_code", "date_from", "value", "region_code")
FOOD_YEAR_KEYS = ("food_category", "year_id")
VERSION_SCHEMA = (
    "price_id bigint, category_code bigint, date_from date, value decimal(18,2),"
    " region_code string, deleted boolean, revised_at timestamp_ntz, revision_id bigint"
)
CHANGE_SCHEMA = f"{VERSION_SCHEMA}, replaces struct<{VERSION_SCHEMA}>"

_IS_VALID = "price_id IS NOT NULL AND change_type IN ('upsert', 'delete')"


def prices_to_versions(prices: DataFrame) -> DataFrame:
    """Convert price rows to the version schema, keeping duplicates."""
    return prices.selectExpr(
        "price_id",
        *STATE_COLUMNS,
        "false AS deleted",
        "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
        "bigint(NULL) AS revision_id",
    )


def revisions_to_versions(revisions: DataFrame) -> DataFrame:
    """Convert revisions with a ``price_id`` and a valid ``change_type`` to the version schema."""
    return revisions.filter(_IS_VALID).selectExpr(
        "price_id",
        *STATE_COLUMNS,
        "change_type = 'delete' AS deleted",
        "revised_at",
        "revision_id",
    )


def filter_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions with a null ``price_id`` or an invalid ``change_type``."""
    return revisions.filter(f"({_IS_VALID}) IS NOT TRUE")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each observation."""
    return deduplicate_by_key(
        versions, ["price_id"], ["revised_at", "revision_id"], last=True
    )


def compute_effective_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest incoming versions that are newer than all ``existing`` ones.

    The ``replaces`` column holds the superseded version, if any.
    """
    current = get_latest_versions(filter_by_keys(existing, incoming, "price_id"))
    is_newer = """
        replaces IS NULL OR (replaces.revision_id IS NULL AND revision_id IS NOT NULL)
        OR revised_at > replaces.revised_at
        OR (revised_at = replaces.revised_at AND revision_id > replaces.revision_id)"""
    return (
        get_latest_versions(incoming)
        .join(
            current.selectExpr("price_id", "struct(*) AS replaces"), "price_id", "left"
        )
        .filter(is_newer)
    )


def compute_delivery_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute effective changes for a delivery in which most keys are new and unique.

    Those rows cannot conflict, so only the rest are sorted, shuffled and joined by
    ``compute_effective_changes``.
    """
    if not existing.isEmpty():
        existing = existing.filter(
            in_ranges(col("price_id"), compute_covering_ranges(incoming, "price_id"))
        )
    candidates = DuplicateCandidates(incoming, "price_id", existing, reused=True)
    resolved = compute_effective_changes(
        existing, materialize(candidates.suspects(incoming))
    )
    return stack(candidates.lone_rows(), resolved)


def compute_original_totals(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate deduplicated observations per named food and year, before any revisions."""
    valid_prices = filter_not_null(with_price_year(prices), "date_from", "value")
    deduped = valid_prices.select(
        "price_id", "category_code", "year_id", "value"
    ).distinct()
    totals = sum_totals_by_name(
        deduped, filter_named_foods(categories), "category_code", ["year_id"]
    )
    return totals.drop("lowest_code")


def to_signed_prices(changes: DataFrame) -> DataFrame:
    """Expand effective changes into price additions (``sign`` 1) and retractions (``sign`` -1)."""
    old_cols = ", ".join(f"replaces.{column}" for column in ("deleted", *STATE_COLUMNS))
    new_cols = ", ".join(("deleted", *STATE_COLUMNS))
    signed = changes.selectExpr(
        f"stack(2, 1, {new_cols}, -1, {old_cols}) AS (sign, {new_cols})"
    )
    return signed.filter("NOT deleted")


def compute_total_deltas(changes: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate effective changes into net sum and count deltas, one row per code and year."""
    valid_prices = filter_not_null(
        with_price_year(to_signed_prices(changes)), "date_from", "value"
    )
    row_deltas = valid_prices.selectExpr(
        "*", "sign * value AS total", "sign AS n_values"
    )
    code_deltas = merge_totals(row_deltas, ["category_code", "year_id"])
    return code_deltas.join(filter_named_foods(categories), "category_code").drop(
        "category_code"
    )


def revision_impact(
    prices: DataFrame, revisions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the foods and years whose rounded mean price the revisions add, remove or change."""
    changes = compute_effective_changes(
        prices_to_versions(prices), revisions_to_versions(revisions)
    )
    totals_and_deltas = {
        True: compute_original_totals(prices, categories),
        False: compute_total_deltas(changes, categories),
    }
    comparison = (
        union_with_label(totals_and_deltas, "is_old")
        .groupBy(*FOOD_YEAR_KEYS)
        .agg(
            expr("sum(if(is_old, total, 0)) AS old_total"),
            expr("sum(if(is_old, n_values, 0)) AS old_n"),
            expr("sum(total) AS new_total"),
            expr("sum(n_values) AS new_n"),
        )
    )
    return comparison.select(
        *FOOD_YEAR_KEYS,
        rounded_mean(2, "old_total", "old_n").alias("old_price"),
        rounded_mean(2, "new_total", "new_n").alias("new_price"),
        "old_n",
        "new_n",
        expr(
            "if(old_n = 0, 'added', if(new_n = 0, 'removed', 'changed')) AS change_kind"
        ),
    ).filter("old_price IS DISTINCT FROM new_price")


class RevisedPrices(LiveResult):
    """A merge-on-read price table with one row per observation.

    Each batch appends new observations to ``originals``, and revisions that supersede all stored
    ones to ``corrections``. No files are rewritten: the latest revision replaces the original at
    read time.
    """

    name = "revised_prices"
    feeds = ("prices", "price_revisions")

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        super().__init__(sources, warehouse)
        self.originals = self._table("originals", VERSION_SCHEMA, sorted_by="price_id")
        self.corrections = self._table(
            "corrections", VERSION_SCHEMA, sorted_by="price_id"
        )
        self.quarantine = self._table("quarantine", get_schema_ddl("price_revisions"))

    def stream(self, prices: DataFrame, revisions: DataFrame) -> DataFrame:
        return union_with_label({False: prices, True: revisions}, "is_revision")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prices = prices_to_versions(batch_df.filter("NOT is_revision"))
        revisions = batch_df.filter("is_revision").select(
            *SOURCE_COLUMNS["price_revisions"]
        )
        new_prices = _filter_new_rows(prices, self.originals.read(batch_id), "price_id")
        invalid_revisions = _filter_new_rows(
            filter_invalid_revisions(revisions),
            self.quarantine.read(batch_id),
            "revision_id",
        )
        run_concurrently(
            self.spark,
            partial(self.originals.add, new_prices, batch_id),
            partial(self.quarantine.add, invalid_revisions, batch_id),
        )
        # Write corrections last, because this commits the batch and makes it visible to readers.
        changes = compute_effective_changes(
            self.corrections.read(batch_id), revisions_to_versions(revisions)
        )
        self.corrections.add(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the current state of each non-deleted observation, with a ``revised`` flag."""
        next_batch_id = self.corrections.next_batch()
        corrections = self.corrections.read(next_batch_id)
        revised_ids = broadcast_if_small(corrections.select("price_id"))
        unrevised = self.originals.read(next_batch_id).join(
            revised_ids, "price_id", "left_anti"
        )
        active = stack(unrevised, get_latest_versions(corrections)).filter(
            "NOT deleted"
        )
        return active.selectExpr(
            "price_id", *STATE_COLUMNS, "revision_id IS NOT NULL AS revised"
        )


def _filter_new_rows(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows whose key is not in ``existing``."""
    return df.distinct().join(
        filter_by_keys(existing.select(key), df, key), key, "left_anti"
    )
