from __future__ import annotations

import itertools
import tracemalloc
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    token_ids,
    tokenizer_path,
    unpack_ids,
)
from wagebasket.llm import jobs, rans, token_files, tokenizing
from wagebasket.llm.token_files import read_token_files, write_token_files
from wagebasket.llm.tokenizing import TextEncoder

WORDS, BYTES = "word_bpe_49k", "byte_bpe_50k"


@cache
def tokenizer_and_encoder(name: str) -> tuple[Tokenizer, TextEncoder]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer, TextEncoder(tokenizer.to_str())


def assert_encodes_like(
    tokenizer: Tokenizer, encoder: TextEncoder, texts: list[str]
) -> None:
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert lengths.tolist() == [len(expected_ids) for expected_ids in expected]
    assert ids.tolist() == list(itertools.chain(*expected))


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("asTt'  .,\n\t\r1!é\xa0\x85\x1c\u2003\u3000\u0301Σ世🙂"), max_size=4
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(name, texts):
    assert_encodes_like(*tokenizer_and_encoder(name), texts)


def test_encoder_handles_split_sensitive_tokenizer_and_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 100)
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer.to_str())
    for seed in range(3):
        assert_encodes_like(
            tokenizer, encoder, [f"{generate_text(seed, 40)}, end.\nNext"]
        )


def test_batch_peak_memory_is_below_word_cache_size():
    tokenizer, _ = tokenizer_and_encoder(WORDS)
    encoder = TextEncoder(tokenizer.to_str())
    words = " ".join(f"incomprehensibilities{n}" for n in range(50_000))
    encoder.encode(pa.array([words]))
    default_pool = pa.default_memory_pool()
    proxy_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(proxy_pool)
    try:
        ids = encoder.encode(pa.array([f"{words[:200]} anew"]))[0].tolist()
    finally:
        # Release the encoder's Arrow buffers, which must not outlive their memory pool.
        del encoder
        pa.set_memory_pool(default_pool)
    assert ids == tokenizer.encode(f"{words[:200]} anew", add_special_tokens=False).ids
    assert proxy_pool.max_memory() < len(words)


def test_token_ids_are_freed_after_each_file():
    _, encoder = tokenizer_and_encoder(WORDS)
    batch = pa.record_batch({"doc_id": [1], "text": ["to be or not " * 5000]})
    tracemalloc.start()
    try:
        contents = token_files._iter_file_contents([batch] * 101, encoder, 2, 1_000_000)
        for _, n_tokens, sections in itertools.islice(contents, 2):
            assert sum(map(len, sections)) > 0
            assert tracemalloc.get_traced_memory()[0] < n_tokens
    finally:
        tracemalloc.stop()


def test_writer_limits_arrow_batch_size_for_long_texts(spark, tmp_path):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    docs = spark.range(0, 60, 1, 1).selectExpr(
        "1 AS doc_id", "repeat('word ', 20000) AS text"
    )
    # With file_tokens=1, each batch is written to a separate file.
    files = write_token_files(
        docs, str(tmp_path), tokenizer_path(WORDS), 2, file_tokens=1
    )
    batch_sizes = [file.n_documents for file in files.collect()]
    assert sum(batch_sizes) == 60 and max(batch_sizes) < 40
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("end_id", [255, 65_535, 65_536])
def test_token_ids_at_dtype_boundaries_round_trip(spark, tmp_path, end_id):
    write_token_files(
        make_df(spark, [(1, "")]), str(tmp_path), tokenizer_path(WORDS), end_id
    )
    assert unpack_ids(read_token_files(spark, str(tmp_path)).first().ids) == [end_id]


@pytest.mark.parametrize("n", [1, rans.BLOCK_TOKENS, 3 * rans.BLOCK_TOKENS + 7])
@pytest.mark.parametrize("vocabulary", [1, 50_000])
def test_blocks_decode_independently_and_compress_to_near_entropy(n, vocabulary):
    ids = (np.random.default_rng(n).zipf(1.3, n) % vocabulary).astype("<u4")
    counts = np.bincount(ids)
    table = rans.build_frequency_table(counts)
    words, word_counts, states = rans.encode_blocks(ids, table)
    assert (rans.decode_blocks(words, word_counts, states, table)[:n] == ids).all()

    tail = ids[(len(states) - 1) * rans.BLOCK_TOKENS :]
    last_block = rans.decode_blocks(
        words[word_counts[:-1].sum() :], word_counts[-1:], states[-1:], table
    )
    assert (last_block[: len(tail)] == tail).all()
    assert 32 * len(words) <= -1.01 * np.log2(counts[ids] / n).sum()


def test_edge_case_documents_round_trip_in_order_across_splits(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        *(generate_text(seed, 300) for seed in range(60)),
    ]
    rows = [*enumerate(texts, -3), (500, "twice"), (500, "twice"), (None, "no id")]
    docs = make_df(spark, rows[::-1], clashing="origin text_hash ids")
    output_dir = str(tmp_path / "a b")
    files = write_token_files(
        docs, output_dir, tokenizer_path(WORDS), end_id=2, file_tokens=5000
    )
    actual = (
        read_token_files(spark, output_dir, split_tokens=20_000)
        .orderBy("start")
        .collect()
    )

    expected = [[*ids, 2] for ids in token_ids(WORDS, [text for _, text in rows])]
    assert [unpack_ids(row.ids) for row in actual] == expected
    starts = itertools.accumulate(map(len, expected), initial=0)
    assert [row[:3] for row in actual] == [
        (doc_id, start, len(ids))
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    assert all(
        Path(output_dir, row.file).stat().st_size == row.n_bytes
        for row in files.collect()
    )


@pytest.mark.parametrize("place", [40, -900])
def test_corrupt_file_fails_checksum_validation(spark, tmp_path, place):
    write_token_files(
        make_df(spark, [(1, generate_text(1, 3000))]),
        str(tmp_path),
        tokenizer_path(WORDS),
        2,
    )
    (file,) = tmp_path.glob("*.rans")
    content = bytearray(file.read_bytes())
    content[place] ^= 0x10  # Flip one bit to simulate corruption.
    file.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_files_and_orphan_files_are_ignored(spark, tmp_path):
    assert write_token_files(
        make_df(spark, []), str(tmp_path), tokenizer_path(WORDS), 2
    ).isEmpty()
    (tmp_path / "part-000000-0000-lost.rans").write_bytes(b"half a file")
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_stored_tokens_job_lists_every_document_with_checksum(spark, sample_dir):
    docs = sorted(jobs.read_table(spark, sample_dir, "documents").collect())
    expected = [
        np.array([*ids, 2], "<u4") for ids in token_ids(WORDS, [d.text for d in docs])
    ]
    starts = itertools.accumulate(map(len, expected), initial=0)
    assert sorted(jobs.stored_tokens(spark, sample_dir).collect()) == [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, expected)
    ]
