from __future__ import annotations

import math
import random
import statistics
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, words
from wagebasket.llm import jobs, splitting_tree
from wagebasket.llm.mixing import mix_sources
from wagebasket.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from wagebasket.operators import joins

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
QUOTAS_SCHEMA = "source_number long, quota long"


@pytest.mark.parametrize(
    "total, marked, drawn", [(20, 7, 10), (9, 8, 4), (5, 0, 2), (900, 300, 450)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    params = (lit(n).cast("long") for n in (total, marked, drawn))
    observed = Counter(
        k
        for (k,) in spark.range(3000)
        .select(sample_hypergeometric(*params, "id"))
        .collect()
    )
    cdf_error = 0.0
    for k in range(drawn + 1):
        n_combinations = math.comb(marked, k) * math.comb(total - marked, drawn - k)
        cdf_error += observed[k] / 3000 - n_combinations / math.comb(total, drawn)
        assert abs(cdf_error) < 0.03 and (n_combinations or not observed[k])


def test_assigns_each_block_once_with_random_shuffle_variance(spark):
    quotas = {0: 6000, 1: 3000, 2: 999, 3: 1}
    assignments = assign_blocks_to_shards(
        make_df(spark, list(quotas.items()), QUOTAS_SCHEMA), 100, seed=1
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (s, b) for s in quotas for b in range(quotas[s])
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(100), 100)
    largest_source_counts = Counter(
        row.shard for row in assignments if row.source_number == 0
    )
    assert statistics.variance(largest_source_counts.values()) == pytest.approx(
        100 * 0.6 * 0.4, rel=0.4
    )


def test_assignment_is_hypergeometric_across_source_groups(spark):
    n_sources = 2 * splitting_tree.SOURCES_PER_GROUP
    quotas_df = make_df(
        spark, [(source, 4) for source in range(n_sources)], QUOTAS_SCHEMA
    )
    assignments = assign_blocks_to_shards(quotas_df, 128, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (s, b) for s in range(n_sources) for b in range(4)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(128), 64)
    for in_subset in (lambda source: source < n_sources / 2, lambda source: source % 2):
        subset_counts = Counter(
            row.shard for row in assignments if in_subset(row.source_number)
        )
        assert statistics.variance(subset_counts.values()) == pytest.approx(
            64 * 0.5 * 0.5, rel=0.35
        )


def test_edge_case_sources_meet_targets_with_any_join_strategy(spark, monkeypatch):
    rng = random.Random(0)
    doc_counts = {"B": 4, "a": 300, "é": 60, None: 36}
    source_names = [source for source, n in doc_counts.items() for _ in range(n)]
    rows = [
        (i, generate_text(i, rng.randint(1, 40)), source)
        for i, source in enumerate(source_names)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        (900, None, "z"),
        *[(901, "a b", "B")] * 2,
    ]
    rows += [(902, generate_text(1, 3000), "a")]
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(words(text))
    # The weights are B 5, a 2, z 1, é 5 and null 2. Only "a" has enough words for its share.
    targets = {
        source: 3 * size for source, size in word_counts.items() if source != "a"
    }
    targets["a"] = word_counts.total() - sum(targets.values())

    def run_mix(rows: list):
        docs = make_df(
            spark, rows, SOURCED_DOCUMENTS_SCHEMA, clashing="unit size shard"
        )
        return mix_sources(docs, (5, 2, 1), shards=5, block_words=100)

    baseline = run_mix(rows)
    assert dict(baseline.sizes.select("source", "target").collect()) == pytest.approx(
        targets
    )
    sampled_rows = baseline.documents.withColumn(
        "partition", spark_partition_id()
    ).collect()
    sampled_words, shard_sizes = Counter(), Counter()
    for row in sampled_rows:
        assert (row.partition, row.unit, row["size"]) == (row.shard, "mine", "mine")
        sampled_words[row.source] += len(words(row.text))
        shard_sizes[row.shard] += 1
    assert all(
        abs(sampled_words[source] - target) <= 1500
        for source, target in targets.items()
    )
    assert all(
        sampled_words[source] == targets[source] for source in ("B", "é", None, "z")
    )
    assert all(
        n <= 3 * rows.count(row)
        for row, n in Counter(row[:3] for row in sampled_rows).items()
    )
    assert len(shard_sizes) == 5 and max(shard_sizes.values()) < 1.4 * min(
        shard_sizes.values()
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert run_mix(rows[::-1]).documents.collect() == [row[:-1] for row in sampled_rows]


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(i, "w w", source) for i, source in enumerate(["a", "b", None] * 20)]
    mix = mix_sources(
        make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA),
        {"a": 1, None: 5},
        budget_share=0.5,
        shards=1,
    )
    assert_same_rows(
        mix.documents.groupBy("source").count().collect(), [("a", 5), (None, 25)]
    )


def test_job_samples_each_source_close_to_target(spark, sample_dir):
    report = jobs.source_mix(spark, sample_dir).toPandas()
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    assert dict(zip(report.doc_id, report["size"])) == {
        d.doc_id: len(words(d.text)) for d in docs
    }
    assert (report.taken <= 3 * report["size"]).all()
    sources = report.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "first"}
    )
    weights = [jobs.SOURCE_WEIGHTS[i % 3] for i in range(len(sources))]
    words_per_weight = (sources.target / weights).max()
    expected = [
        min(words_per_weight * weight, 3 * size)
        for weight, size in zip(weights, sources["size"])
    ]
    assert list(sources.target) == pytest.approx(expected)
    assert sum(expected) == pytest.approx(report["size"].sum())
    assert list(sources.taken) == pytest.approx(expected, rel=0.1)


def sampling_hash(key: int, epoch: int) -> int:
    """Compute Spark's xxhash64 of a document key, an epoch and the sampling seed 0."""
    digest = 42
    for field in (
        struct.pack("<q", key),
        struct.pack("<i", epoch),
        struct.pack("<i", 0),
    ):
        digest = xxhash.xxh64_intdigest(field, digest)
    return digest - (digest >> 63 << 64)


def test_selected_documents_match_sequential_sampling(spark, sample_dir):
    mix = mix_sources(
        jobs.read_table(spark, sample_dir, "documents"), jobs.SOURCE_WEIGHTS
    )
    rows = mix.sizes.where("size > 0").collect()
    expected = []
    for source, source_size, remaining in {
        (row.source, row.source_size, row.target) for row in rows
    }:
        queue = sorted(
            (
                epoch,
                sampling_hash(row.document_key, epoch),
                row.document_key,
                row["size"],
            )
            for epoch in range(math.ceil(remaining / source_size))
            for row in rows
            if row.source == source
        )
        while queue and queue[0][-1] <= remaining:
            epoch, _, key, size = queue.pop(0)
            expected.append((key, epoch))
            remaining -= size
        candidates = [
            (abs(size - remaining), key, epoch)
            for epoch, _, key, size in queue
            if size < 2 * remaining
        ]
        expected += [best_fit[1:] for best_fit in sorted(candidates)[:1]]
    assert sorted(mix.documents.select("document_key", "epoch").collect()) == sorted(
        expected
    )


def test_job_report_matches_written_shards(spark, sample_dir, tmp_path):
    report_df = jobs.source_mix(spark, sample_dir, f"{tmp_path}/mix")
    locations = {}
    sampled_words = Counter()
    for shard in range(16):
        shard_rows = pq.read_table(f"{tmp_path}/mix/shard={shard}").to_pylist()
        assert len({row["source"] for row in shard_rows}) > 1
        for position, row in enumerate(shard_rows):
            locations.setdefault(row["doc_id"], []).append(f"{shard}:{position}")
            sampled_words[row["doc_id"]] += len(words(row["text"]))
    for row in report_df.collect():
        assert (row.places, row.taken) == (
            ",".join(locations.get(row.doc_id, [])),
            sampled_words[row.doc_id],
        )
