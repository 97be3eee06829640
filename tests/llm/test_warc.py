from __future__ import annotations

import base64
import hashlib
import random
import struct

import pytest
import zstandard

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    make_df,
    generate_text,
)
from wagebasket.llm import jobs
from wagebasket.llm.warc import UNKNOWN_URL, read_warc, write_warc
from wagebasket.operators import joins

PAGES_SCHEMA = "page_id long, url string, html string"


def test_archived_pages_job_matches_sql(spark, sample_dir):
    assert_job_matches_sql(spark, jobs.archived_pages, sample_dir)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    url = "http://a.example/"
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\r\n"
    long_html = generate_text(1, 200_000)
    cases = [
        ((1, url, "same"), (url, "revisit", 3)),
        ((3, None, "same"), (UNKNOWN_URL, "response", None)),
        ((None, url, "same"), (url, "revisit", 3)),
        ((0, url, None), (url, "response", None)),
        ((-4, url, ""), (url, "revisit", 0)),
        (
            (6, f"{url}é\r\nPage-ID:9", warc_like_html),
            (f"{url}%C3%A9%0D%0APage-ID:9", "response", None),
        ),
        ((7, url, long_html), (url, "response", None)),
        ((8, url, "twice"), (url, "response", None)),
        ((8, url, "twice"), (url, "response", None)),
    ]
    pages = make_df(
        spark,
        [page for page, _ in cases],
        PAGES_SCHEMA,
        clashing="digest payload original_id",
    )
    write_warc(pages, str(tmp_path), file_bytes=1000)

    expected = []
    for (page_id, _, html), record in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_payload = payload if record[1] == "response" else None
        expected.append((page_id, *record, len(payload), digest, stored_payload))
    assert_same_rows(
        read_warc(spark, str(tmp_path)).drop("file", "offset").collect(), expected
    )


def parse_warc_records(content: bytes):
    """Yield the headers and content block of each WARC record, one per zstd frame."""
    (dict_size,) = struct.unpack_from("<I", content, 4)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )
    remaining = content[8 + dict_size :]
    while remaining:
        frame_decompressor = decompressor.decompressobj()
        header_bytes, _, body = frame_decompressor.decompress(remaining).partition(
            b"\r\n\r\n"
        )
        headers = dict(
            line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
        )
        assert body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        yield headers, body[:-4]
        remaining = frame_decompressor.unused_data


def test_independently_parsed_records_match_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(0)
    payloads = [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(80))]
    rows = [
        (i, f"http://a.example/{i}", rng.choice(payloads))
        for i in rng.sample(range(999), 300)
    ]
    write_warc(
        make_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        file_bytes=8000,
        dictionary_bytes=4096,
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        is_last = all(
            page_id >= other_id
            for other_id, _, text in rows
            if (text or "") == (html or "")
        )
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (url, "response" if is_last else "revisit", digest, payload * is_last)
        )
    header_names = ("WARC-Target-URI", "WARC-Type", "WARC-Payload-Digest")
    actual = [
        (*(headers[name] for name in header_names), block.partition(b"\r\n\r\n")[2])
        for file in tmp_path.glob("**/*.warc.zst")
        for headers, block in parse_warc_records(file.read_bytes())
    ]
    assert sorted(actual) == sorted(expected)


def test_record_supports_random_access_with_offset_and_dictionary(spark, tmp_path):
    template = "<html><head>" + generate_text(0, 300) + "</head><body>{}</body></html>"
    rows = [
        (i, f"http://a.example/{i}", template.format(generate_text(i, 30)))
        for i in range(200)
    ]
    write_warc(
        make_df(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        dictionary_bytes=8192,
    )
    target_row = read_warc(spark, str(tmp_path)).filter("page_id = 150").first()

    content = (tmp_path / target_row.file).read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )
    record = decompressor.decompressobj().decompress(content[target_row.offset :])
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.endswith(rows[150][2].encode() + b"\r\n\r\n")
    assert (
        len(content)
        < sum(len(zstandard.compress(html.encode())) for *_, html in rows) / 2
    )

    (tmp_path / target_row.file).write_bytes(content[:-9])  # Simulate a truncated file.
    with pytest.raises(Exception, match="ends inside"):
        read_warc(spark, str(tmp_path)).collect()


def test_long_urls_are_truncated_only_for_dictionary_training(
    spark, tmp_path, monkeypatch
):
    original_train_dictionary = zstandard.train_dictionary
    sample_sizes = []

    def spy_train_dictionary(size, samples, **options):
        sample_sizes.extend(map(len, samples))
        return original_train_dictionary(size, samples, **options)

    monkeypatch.setattr(zstandard, "train_dictionary", spy_train_dictionary)
    urls = {i: f"http://a.example/{i}/{'x' * 500_000}" for i in range(2)}
    write_warc(
        make_df(spark, [(*page, "same") for page in urls.items()], PAGES_SCHEMA),
        str(tmp_path),
    )
    assert max(sample_sizes) < 40_000
    assert (
        dict(read_warc(spark, str(tmp_path)).select("page_id", "url").collect()) == urls
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(make_df(spark, rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3)
    actual = read_warc(spark, str(tmp_path)).select("page_id", "refers_to").collect()
    assert dict(actual) == {1: None, 2: None, 3: 4, 4: None}


def test_empty_input_writes_no_archives_and_existing_output_is_rejected(
    spark, tmp_path
):
    assert write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_warc(make_df(spark, [(1, "u", "x")], PAGES_SCHEMA), str(tmp_path))
