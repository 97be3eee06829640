"""Ingest deliveries incrementally, deduplicating records and maintaining a per-delivery ledger.

An inbox has a partition ``<feed>.parquet/delivery_start=<date>`` for each delivery. In a feed
without these partitions, each row is assigned to the delivery for the quarter it was received in.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from wagebasket.operators.repeats import DuplicateCandidates
from wagebasket.operators.rows import stack, union_with_label
from wagebasket.session import run_concurrently
from wagebasket.sources import Sources, Warehouse, materialize, values_in
from wagebasket.sources.schemas import SOURCE_COLUMNS, get_schema_ddl
from wagebasket.streaming.live import LiveResult

RECORD_ID_COLUMNS = {"prices": "price_id", "payroll": "payroll_id"}

_ENTRY_SCHEMA = (
    "delivery_start date, n_delivered bigint, n_new bigint,"
    " n_values bigint, new_value_sum decimal(38,2)"
)


class IngestedFeed(LiveResult):
    """The deduplicated records and ledger entries of one feed.

    A record is attributed to its earliest delivery and stored with the one it was ingested from.
    If an earlier delivery arrives late, it is reattributed; ``credits`` stores only those changes.
    New records without duplicates are written to the table without a shuffle.
    """

    folder_columns = {"delivery_start": "date"}
    always_has_inbox = True
    open_files = 32

    def __init__(self, inbox: Sources, warehouse: Warehouse, feed: str) -> None:
        self.name = f"ingested_{feed}"
        self.feeds = (feed,)
        self._key = RECORD_ID_COLUMNS[feed]
        super().__init__(inbox, warehouse)
        partitioned_table = partial(self._table, divided_by="year_id")
        self.records = partitioned_table(
            "rows", f"{get_schema_ddl(feed)}, delivery_start date, year_id int"
        )
        self.credits = partitioned_table(
            "credits", f"{self._key} bigint, delivery_start date, year_id int"
        )
        self.entries = self._table("ledger", _ENTRY_SCHEMA)

    def stream(self, feed: DataFrame) -> DataFrame:
        delivery_start = expr(
            "nvl(delivery_start, trunc(date(received_at), 'quarter'))"
        )
        return feed.withColumns(
            {"delivery_start": delivery_start, "year_id": year("received_at")}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates share the original's received_at, so only this batch's years are scanned.
        in_batch_years = col("year_id").isin(values_in(batch_df) if batch_id else [])
        reattributions = self.credits.read(batch_id)
        existing = stack(
            self.records.read(batch_id).select(*reattributions.columns), reattributions
        ).filter(in_batch_years)
        candidates = DuplicateCandidates(batch_df, self._key, existing, reused=True)
        unique_rows, batch_candidates, existing_candidates = (
            candidates.lone_rows(),
            *map(candidates.suspects, (batch_df, existing)),
        )
        grouped_candidates = batch_candidates.groupBy(
            *SOURCE_COLUMNS[self.feeds[0]], "year_id", "delivery_start"
        )
        candidate_counts = materialize(
            grouped_candidates.agg(count("*").alias("n_delivered"))
        )
        attributions = existing_candidates.groupBy(self._key).agg(
            F.min("delivery_start").alias("credited")
        )
        first_delivery = F.min("delivery_start").over(Window.partitionBy(self._key))
        earliest = materialize(
            candidate_counts.join(attributions, self._key, "left")
            .withColumn("first", first_delivery)
            .filter("delivery_start = first AND (credited IS NULL OR first < credited)")
        )
        new_rows = earliest.filter("credited IS NULL")
        reattributed_rows = earliest.filter("credited IS NOT NULL")
        run_concurrently(
            self.spark,
            partial(
                self.records.add,
                stack(unique_rows, new_rows),
                batch_id,
                rebalance=False,
            ),
            partial(self.credits.add, reattributed_rows, batch_id, rebalance=False),
        )
        entries = stack(
            self.records.read_batch(batch_id).selectExpr(
                "delivery_start",
                "1L AS n_delivered",
                "1L AS n_new",
                "nvl2(value, 1L, 0L) AS n_values",
                "value AS new_value_sum",
            ),
            candidate_counts.selectExpr(
                "delivery_start", "n_delivered", "0L AS n_new", "0L AS n_values"
            ),
            # Avoid double counting: these rows are in both the stored batch and candidate_counts.
            new_rows.selectExpr("delivery_start", "-1L AS n_delivered"),
            reattributed_rows.selectExpr(
                "value", "stack(2, delivery_start, 1L, credited, -1L)"
            )
            .toDF("value", "delivery_start", "n_new")
            .filter("delivery_start IS NOT NULL")
            .selectExpr(
                "*",
                "n_new * value AS new_value_sum",
                "nvl2(value, n_new, 0) AS n_values",
            ),
        )
        self.entries.add(_sum_ledger_entries(entries, "delivery_start"), batch_id)

    def read(self) -> DataFrame:
        return self.records.read().drop("delivery_start", "year_id")


class DeliveryIngest:
    """Ingest the prices and payroll feeds, each into its own table and ledger."""

    def __init__(self, inbox: Sources, warehouse: Warehouse) -> None:
        self._spark = inbox.spark
        self.feeds = {
            feed: IngestedFeed(inbox, warehouse, feed) for feed in RECORD_ID_COLUMNS
        }

    def take_in(self) -> None:
        """Ingest files that have arrived since the last call, or resume an interrupted call.

        Files may be removed from the inbox once they have been ingested.
        """
        run_concurrently(self._spark, *(feed.catch_up for feed in self.feeds.values()))

    def ledger(self) -> DataFrame:
        """Return delivered, new, duplicate and cumulative stored counts per feed and delivery."""
        entries = union_with_label(
            {name: feed.entries.read() for name, feed in self.feeds.items()}, "feed"
        )
        running_total = F.sum("n_new").over(
            Window.partitionBy("feed").orderBy("delivery_start")
        )
        return _sum_ledger_entries(entries, "feed", "delivery_start").select(
            "feed",
            "delivery_start",
            "n_delivered",
            "n_new",
            expr("n_delivered - n_new AS n_repeated"),
            expr("if(n_values > 0, new_value_sum, NULL) AS new_value_sum"),
            running_total.alias("n_stored"),
        )


def _sum_ledger_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    metric_cols = ("n_delivered", "n_new", "n_values", "new_value_sum")
    return entries.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
