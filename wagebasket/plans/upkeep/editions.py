"""Publish a versioned study snapshot (an edition) and its diff after each ingestion run.

An edition is a directory ``editions/edition=<n>`` with the tables ``primary``, ``secondary``,
``answers`` and ``changes``. It is published atomically, is immutable, and can serve as the
warehouse for any analysis that reads stored tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagebasket.operators.rows import union_with_label
from wagebasket.plans.study.gdp import build_gdp
from wagebasket.plans.study.workflow import compute_key_metrics
from wagebasket.plans.upkeep import revisions
from wagebasket.plans.upkeep.refresh import CodeTotals, union_feeds
from wagebasket.session import run_concurrently
from wagebasket.settings import HOME_COUNTRY_PREFIX
from wagebasket.sources import Sources, Warehouse
from wagebasket.sources.files import Folder
from wagebasket.streaming.deliveries import DeduplicationStore
from wagebasket.streaming.live import FileBasedLiveResult

_RESULT_KEYS = ["analysis", "subject", "year_id"]


class CorrectedPanel(FileBasedLiveResult):
    """The primary table with price corrections applied and price and payroll records deduplicated.

    A price and its corrections may arrive out of order. Each superseding version is logged with
    the version it replaces, and the delta is applied to the totals. The cost of a run therefore
    scales with its new data, and a food or year is removed when its last price is deleted.
    """

    name = "corrected_primary"
    feeds = ("prices", "payroll", "price_revisions")

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        super().__init__(sources, warehouse)
        self.changes = self._table(
            "changes", revisions.CHANGE_SCHEMA, sorted_by="price_id"
        )
        self.seen = DeduplicationStore(
            self.spark, f"{self.home.path}/seen_payroll", "payroll_id"
        )
        self.totals = CodeTotals(sources, f"{self.home.path}/totals")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prices, payroll, price_revisions = self.tables_of(batch_df)
        incoming = revisions.prices_to_versions(prices).union(
            revisions.revisions_to_versions(price_revisions)
        )

        def record_changes() -> None:
            existing = self.changes.read(batch_id).drop("replaces")
            self.changes.add(
                revisions.compute_delivery_changes(existing, incoming), batch_id
            )

        deduplicate_payroll = partial(self.seen.admit, payroll, batch_id)
        _, new_payroll = run_concurrently(
            self.spark, record_changes, deduplicate_payroll
        )
        signed_prices = revisions.to_signed_prices(self.changes.read_batch(batch_id))
        self.totals.add(
            union_feeds(signed_prices, new_payroll, price_sign="sign"), batch_id
        )

    def read(self) -> DataFrame:
        return self.totals.panel()

    def progress(self) -> str:
        """Return a token (query ID and next batch ID) that changes whenever data is ingested."""
        return f"{self.home.read_text('checkpoint/metadata')} {self.totals.table.next_batch()}"


class Editions:
    """The published editions of a warehouse, numbered from 1."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = Folder(warehouse.spark, f"{warehouse.path}/editions")

    def publish(
        self,
        sources: Sources,
        inbox: str | None = None,
        edition: int | None = None,
        prefix: str = HOME_COUNTRY_PREFIX,
    ) -> int:
        """Ingest new files, publish an edition and return its number.

        Without ``edition``, a new one is published only if data has arrived since the latest. An
        explicit ``edition``, such as a scheduler's run number, is published even with no new data,
        and requesting it again is a no-op.
        """
        latest_edition = max(self.numbers(), default=0)
        if edition in self.numbers():
            return edition
        if edition is not None and edition <= latest_edition:
            raise ValueError(
                f"The next edition must come after {latest_edition}, so it cannot be {edition}"
            )
        panel = CorrectedPanel(sources, self._warehouse)
        panel.catch_up(inbox)
        if (
            edition is None
            and latest_edition
            and self._basis_of(latest_edition) == panel.progress()
        ):
            return latest_edition

        staging_dir = self._folder.draft_name()
        staging = Warehouse(self._spark, f"{self._folder.path}/{staging_dir}")
        run_concurrently(
            self._spark,
            partial(staging.store, "primary", panel.read()),
            partial(staging.store, "secondary", build_gdp(sources.economies)),
        )
        metrics = staging.store("answers", compute_key_metrics(staging, prefix))
        previous_metrics = (
            self.read(latest_edition, "answers") if latest_edition else metrics.limit(0)
        )
        staging.store("changes", diff_results(previous_metrics, metrics))
        self._folder.write_text(f"{staging_dir}/basis.txt", panel.progress())
        self._folder.move(staging_dir, f"edition={edition or latest_edition + 1}")
        return edition or latest_edition + 1

    def numbers(self) -> list[int]:
        """Return the numbers of all fully published editions in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self._folder.names())

    def read(self, edition: int, table: str) -> DataFrame:
        """Read an edition's ``primary``, ``secondary``, ``answers`` or ``changes`` table."""
        return (
            Warehouse(self._spark, f"{self._folder.path}/edition={edition}")
            .result(table)
            .read()
        )

    def history(self) -> DataFrame:
        """Return the union of all ``changes`` tables, labelled by edition."""
        return union_with_label(
            {n: self.read(n, "changes") for n in self.numbers()}, "edition"
        )

    def _basis_of(self, edition: int) -> str:
        return self._folder.read_text(f"edition={edition}/basis.txt")


def diff_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the key metrics that were added, removed or changed, using null-safe equality."""
    return (
        union_with_label({False: old, True: new}, "is_new")
        .groupBy(*_RESULT_KEYS)
        .agg(
            expr("""CASE WHEN every(is_new) THEN 'added' WHEN any(is_new) THEN 'changed'
                   ELSE 'removed' END AS change_kind"""),
            expr("max(if(is_new, NULL, figure)) AS old_figure"),
            expr("max(if(is_new, figure, NULL)) AS new_figure"),
        )
        .filter("change_kind != 'changed' OR old_figure IS DISTINCT FROM new_figure")
    )
