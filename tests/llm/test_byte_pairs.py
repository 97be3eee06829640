from __future__ import annotations

import hashlib
import os
import random
import sys
import unicodedata
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, get_executed_plan, generate_text
from wagebasket.llm import jobs
from wagebasket.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
)

BYTE_TOKENS = tuple(bytes([byte]) for byte in range(256))
SMALL_VOCABULARY = Vocabulary(
    (*BYTE_TOKENS, b"aa", b"ab", b"aaaa", b"bab", b" a", b"aab", b"'s")
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def make_reference_encoder(vocabulary: Vocabulary):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


def assert_round_trip(spark, texts: list, vocabulary: Vocabulary, **options) -> None:
    docs = make_df(spark, [(None, text) for text in texts], clashing="ids word slot")
    encoded_df = encode_texts(docs, vocabulary, **options)
    encode = make_reference_encoder(vocabulary)
    rows = encoded_df.select(
        "text", "ids", decode_ids(col("ids"), vocabulary), "word"
    ).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for text, *actual in rows:
        assert actual == [encode(text or ""), (text or "").encode(), "mine"]


def test_edge_case_and_long_texts_match_tiktoken(spark, vocabulary):
    rng = random.Random(0)
    alphabet = [*"aeth 's\n\t.1½é世🙂\x00\x1c\x85\xa0\u2003\u180e\ufeff", "'ll", "  "]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(0, 50_000),
        "a" * 200_001,
        "abb" * 30_000 + " " * 50_000,
        generate_text(1, 3000).replace(" ", ""),
        "".join(map(chr, range(256))),
        *("".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)),
    ]
    assert_round_trip(spark, texts, vocabulary)


@pytest.mark.parametrize("table_bytes", [0, 300, 1 << 20])
def test_precomputed_word_table_size_does_not_affect_token_ids(spark, table_bytes):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaab ", k=rng.randrange(40))) for _ in range(300)]
    assert_round_trip(spark, texts, SMALL_VOCABULARY, table_bytes=table_bytes)


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(spark):
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        "".join(f"{char}'s" for char in assigned[offset::50]) for offset in range(50)
    ]
    assert_round_trip(spark, texts, SMALL_VOCABULARY)


def test_decoding_returns_bytes_and_replaces_unknown_ids(spark):
    id_lists = [[0xC3], [0xC3, 0xA9, 257], [], None, [97, None, -1, 999]]
    df = make_df(spark, [*enumerate(id_lists)], "n long, ids array<int>").sort("n")
    decoded = [
        row[0] for row in df.select(decode_ids(col("ids"), SMALL_VOCABULARY)).collect()
    ]
    assert decoded == [
        b"\xc3",
        "éab".encode(),
        b"",
        None,
        "a\ufffd\ufffd\ufffd".encode(),
    ]


def test_encoding_avoids_shuffle_and_handles_empty_input(spark):
    assert "Exchange" not in get_executed_plan(
        encode_texts(make_df(spark, [(1, "ab ab ab")]), SMALL_VOCABULARY)
    )
    assert encode_texts(make_df(spark, []), SMALL_VOCABULARY).collect() == []


@pytest.mark.parametrize(
    ("pieces", "message"),
    [(BYTE_TOKENS[1:], "every single byte"), ((*BYTE_TOKENS, b"abc"), "no merge")],
)
def test_rejects_invalid_bpe_vocabulary(spark, pieces, message):
    with pytest.raises(ValueError, match=message):
        encode_texts(make_df(spark, []), Vocabulary(pieces))


def test_job_hashes_token_ids_and_text_of_every_document(spark, sample_dir, vocabulary):
    encode = make_reference_encoder(vocabulary)
    expected = []
    for doc in jobs.read_table(spark, sample_dir, "documents").collect():
        ids = np.array(encode(doc.text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids, (doc.text or "").encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert_same_rows(jobs.encoded_documents(spark, sample_dir).collect(), expected)
