"""Test duplicate candidate detection and how it reduces shuffling during ingestion."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparing import collect_rows
from tests.tables import price, write_rows
from tests.watching import watched_shuffles
from wagebasket.operators import joins
from wagebasket.operators.repeats import DuplicateCandidates
from wagebasket.plans.upkeep.ingest import DeliveryIngest
from wagebasket.sources import Sources
from wagebasket.sources.schemas import SOURCE_COLUMNS


@pytest.mark.parametrize("bitmap_words", [1, 8, joins.BITMAP_WORDS])
def test_duplicate_keys_are_never_classified_as_unique(
    spark, monkeypatch, bitmap_words
):
    def create_keys_df(keys):
        return spark.createDataFrame([(key,) for key in keys], "key long")

    monkeypatch.setattr(joins, "BITMAP_WORDS", bitmap_words)
    int64_bounds = [-(1 << 63), (1 << 63) - 1]
    keys = [
        None,
        *range(-500, 500),
        *int64_bounds * 2,
        -1,
        40,
        40,
        *[100] * 3,
        200,
        *[201] * 4,
    ]
    existing_keys = [None, -300, -300, 333, 9999]
    detector = DuplicateCandidates(
        create_keys_df(keys), "key", create_keys_df(existing_keys)
    )
    unique_keys = [key for (key,) in detector.lone_rows().collect()]
    candidate_keys = [
        key for (key,) in detector.suspects(create_keys_df(keys)).collect()
    ]
    assert Counter(unique_keys + candidate_keys) == Counter(keys)
    assert set(unique_keys).isdisjoint(
        [*int64_bounds, -1, 40, 100, 200, 201, *existing_keys]
    )
    if bitmap_words > 100:
        # A key that occurs three or more times marks every key in its bitmap cell as a candidate.
        flagged_cell_keys = [*range(32, 48), *range(96, 112), *range(192, 208)]
        assert set(candidate_keys) == {
            None,
            *int64_bounds,
            -1,
            -300,
            333,
            *flagged_cell_keys,
        }


def test_candidate_count_scales_linearly_as_bitmap_fills(spark, monkeypatch):
    def count_candidates(n_keys):
        df = spark.range(n_keys).union(spark.range(0, n_keys, 100))
        return DuplicateCandidates(df, "id").suspects(df).count()

    monkeypatch.setattr(joins, "BITMAP_WORDS", 512)
    small_count = count_candidates(10_000)
    large_count = count_candidates(100_000)
    assert 200 <= small_count < 220
    assert 2000 <= large_count < 11 * small_count


def test_ingest_does_not_shuffle_unique_records(spark, land, warehouse):
    prices = [price(1, 2020, 1, price_id=n) for n in range(8000)]
    ingest = DeliveryIngest(
        Sources(spark, land("a", prices=prices[:4000] + prices[:9])), warehouse
    )
    with watched_shuffles() as shuffle_counts:
        ingest.take_in()
        land("b", prices=prices[3990:])
        ingest.take_in()
    assert 0 < sum(shuffle_counts) < len(prices) / 4
    assert collect_rows(ingest.ledger(), "n_new", "n_repeated") == [(8000, 19)]
    assert sorted(collect_rows(ingest.feeds["prices"].read(), "price_id")) == [
        *zip(range(8000))
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_id_is_stored_again_only_when_reattributed_to_earlier_delivery(
    spark, tmp_path, warehouse
):
    prices = [price(1, 2020, 1, price_id=n) for n in range(100)]
    feed = DeliveryIngest(Sources(spark, str(tmp_path)), warehouse).feeds["prices"]
    reattribution_counts = []
    for start_month, rows in (("10", prices), ("01", prices[:2]), ("04", prices[1:4])):
        folder = tmp_path / "prices.parquet" / f"delivery_start=2021-{start_month}-01"
        write_rows(folder / "a.parquet", "prices", rows)
        feed.catch_up()
        reattribution_counts.append(feed.credits.read().count())
    assert reattribution_counts == [0, 2, 4]
    ledger = DeliveryIngest(feed.sources, warehouse).ledger().orderBy("delivery_start")
    entries = collect_rows(ledger, "n_delivered", "n_new", "new_value_sum")
    assert entries == [(2, 2, 2), (3, 2, 2), (100, 96, 96)]
    assert feed.read().columns == list(SOURCE_COLUMNS["prices"])
    assert sorted(collect_rows(feed.read(), "price_id")) == [*zip(range(100))]
