from __future__ import annotations

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    token_ids,
    unpack_ids,
)
from wagebasket.llm import jobs
from wagebasket.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(100, 25)
    clean_texts = {i: generate_text(i, 150) for i in range(30)} | {
        30: generate_text(30, 20_000),
        None: generate_text(31, 50),
    }
    texts = clean_texts | dict(enumerate(EDGE_CASE_TEXTS, 40))
    texts |= {1: f"{clean_texts[1]}\n{footer}", 2: f"{clean_texts[2]}\n{footer}"}
    texts |= {
        50: generate_text(50, 400).replace(" ", " | "),
        51: clean_texts[3],
        52: f"{clean_texts[4]} more",
    }
    rows = [
        (i, text, None, ["a", "b", None][(i or 0) % 3], None)
        for i, text in texts.items()
    ]
    labels = [(i, 1, None) for i in range(31)] + [(None, 1, 0), (50, None, 0)]
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    docs = make_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA)
    results = []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        with_extra_cols = docs.selectExpr(
            "*", "'mine' AS kept", "'mine' AS shard", "0 AS removed_runs"
        )
        docs = materialize(stage(spark, with_extra_cols, str(tmp_path)))
        results.append(docs.collect())
    filtered, line_deduped, deduped, mixed, segments = results

    assert Counter(row.doc_id for row in filtered) == Counter([*clean_texts, 5, 51, 52])
    assert Counter(row.doc_id for row in line_deduped) == Counter([*clean_texts, 5, 52])
    assert {row[:2] for row in deduped} == (clean_texts | {1: texts[1]}).items()
    assert len(deduped) == len(clean_texts)
    assert {row.doc_id: row.n_chars for row in deduped if row.n_chars} == {
        2: len(clean_texts[2])
    }
    assert set(mixed) <= set(deduped) and max(Counter(mixed).values()) == 3
    remaining_tokens = Counter()
    for row, ids in zip(mixed, token_ids("byte_bpe_50k", [row.text for row in mixed])):
        remaining_tokens[row.doc_id] += len(ids) + 1
    for segment in segments:
        remaining_tokens[segment.doc_id] -= segment.length
    assert not any(remaining_tokens.values())


def test_near_duplicate_is_dropped_when_only_its_edited_lines_remain(spark, tmp_path):
    lines = [generate_text(n, 30) for n in range(40)]
    edited = [
        f"{line} changed" if n % 10 == 0 else line for n, line in enumerate(lines)
    ]
    texts = [lines, edited, [*lines[:20], generate_text(50, 600)]]
    rows = [(i, "\n".join(text), None, "a", None) for i, text in enumerate(texts)]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def deduplicate(docs) -> list[tuple]:
        deduped = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
        return sorted(row[:2] for row in deduped.collect())

    line_deduped = corpus_pipeline.delete_repeated_lines(
        spark, make_df(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert deduplicate(materialize(line_deduped)) == [
        rows[0][:2],
        (2, generate_text(50, 600)),
    ]
    unrelated = (1, generate_text(60, 99), None, "a", None)
    assert deduplicate(make_df(spark, [rows[0], unrelated], DOCUMENTS_SCHEMA)) == [
        rows[0][:2],
        unrelated[:2],
    ]


def test_packing_stage_stores_token_ids_and_packed_documents_job_omits_them(
    spark, tmp_path
):
    texts = [generate_text(0, 3000), generate_text(1, 40), generate_text(2, 700), None]
    docs = make_df(
        spark,
        [(i, text, None, "a", None) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    packed = materialize(
        corpus_pipeline.pack_into_sequences(spark, docs, str(tmp_path))
    )
    ids_by_doc = [[] for _ in texts]
    for segment in sorted(packed.collect(), key=lambda segment: segment.start):
        assert zlib.crc32(segment.ids) == segment.ids_crc32
        ids_by_doc[segment.doc_id] += unpack_ids(segment.ids)
    assert ids_by_doc == [[*ids, 1] for ids in token_ids("byte_bpe_50k", texts)]

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        *jobs.packed_documents(spark, str(tmp_path)).columns,
        "ids",
    ] == packed.columns


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    for job in (jobs.source_mix, jobs.duplicate_groups, jobs.deduplicated_lines):
        assert job(spark, str(tmp_path)).collect() == []


def test_cli_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch, capsys):
    rows = [(i, generate_text(i, 30), None, "a", None) for i in range(5)]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    stage_inputs = []

    def drop_first_document(spark, docs, sf_dir):
        stage_inputs.append(sorted(row.doc_id for row in docs.collect()))
        if len(stage_inputs) == 2:
            raise InterruptedError
        return docs.filter(docs.doc_id > stage_inputs[-1][0])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_document) for name in "ab"]
    )
    argv = ["--data", str(tmp_path), "--output", f"{tmp_path}/stages"]
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert stage_inputs == [[0, 1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4]]
    assert capsys.readouterr().out == "a\t4\nb\t3\n"
