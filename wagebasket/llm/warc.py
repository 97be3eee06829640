"""Read and write web pages as ``.warc.zst`` archives of dictionary-compressed WARC 1.1 records.

Compressing each record separately allows random access by offset, but misses redundancy across
records. A Zstandard dictionary trained on the records recovers the compression ratio. Each archive
starts with the dictionary, in the skippable frame the format reserves, so it is self-contained.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha1, substring, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from wagebasket.llm.columns import text_or_empty, hash_uniform
from wagebasket.llm.frames import materialize_lookup
from wagebasket.llm.task_files import (
    commit_manifest,
    create_file,
    new_file_name,
    open_file,
    prepare_folder,
    read_manifest,
)

UNKNOWN_URL = "about:blank"

# Values fixed by the WARC specification and its Zstandard annex.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER_FORMAT = "<II"
_BLANK_LINE = b"\r\n\r\n"
_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)

_SAMPLE_SIZE = 16 << 10
_MIN_SAMPLES = 16
_READ_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    dictionary_bytes: int = 110 << 10,
    sample_records: int = 2000,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    a response record and the others get revisit records that refer to it. The dictionary is
    trained on at most ``sample_records`` records, with payloads truncated to 16,384 bytes and URLs
    to 16,384 characters; it affects only the size of the archives.

    Null html becomes an empty payload, and archived payloads are never truncated. A null URL
    becomes ``about:blank``; characters not allowed in a URI are percent-encoded. Null ids sort
    first. Duplicate rows each get a record, and all that tie for the largest id are responses.
    Empty input produces no files. Other columns are ignored.
    """
    location = prepare_folder(pages.sparkSession, folder)
    records = _with_revisit_targets(pages, min_revisit_bytes)
    sample = _sample_records(records, sample_records, pages.count())
    dictionary = _train_dictionary(
        [_serialize_record(row, captured_at) for row in sample], dictionary_bytes, level
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dict_data=zstd_dict, write_checksum=True
        )
        rows = (row for batch in batches for row in batch.to_pylist())
        frames = (
            compressor.compress(_serialize_record(row, captured_at)) for row in rows
        )
        for part, first_frame in enumerate(frames):
            file_name = new_file_name(
                TaskContext.get().partitionId(), part, ".warc.zst"
            )
            dictionary_frame = (
                struct.pack(
                    _FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(dictionary)
                )
                + dictionary
            )
            with create_file(location, file_name) as file:
                n_records, n_bytes = 1, file.write(dictionary_frame + first_frame)
                while n_bytes < file_bytes and (frame := next(frames, None)):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(frame)
            yield pa.record_batch(
                {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    return commit_manifest(
        records.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``write_warc``, streaming each archive in its own task.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. For a revisit
    record, ``payload`` is null and ``refers_to`` is the page id of its response. ``file`` and
    ``offset`` locate the record's frame. A payload digest mismatch raises an error.
    """
    manifest, location = read_manifest(spark, folder, _MANIFEST_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_name in (
            file_name for batch in batches for file_name in batch["file"].to_pylist()
        ):
            with open_file(location, file_name) as file:
                for offset, record in _decompress_frames(file, file_name):
                    rows.append(
                        _parse_record(record) | {"file": file_name, "offset": offset}
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    n_files = max(1, manifest.count())
    return manifest.repartitionByRange(n_files, "file").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the canonical page's id and URL to each page whose payload is duplicated."""
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    revisit_targets = (
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"), count("*").alias("n_pages")
        )
        .where("n_pages > 1")
        .selectExpr("digest", "last.page_id AS original_id", "last.url AS original_url")
    )
    return rows.join(materialize_lookup(revisit_targets), "digest", "left")


def _sample_records(records: DataFrame, max_samples: int, n_pages: int) -> list[dict]:
    hashed = records.withColumn("draw", hash_uniform(col("page_id"), col("url")))
    candidates = hashed.where(col("draw") * n_pages < 2 * max_samples)
    unbounded_columns = ("payload", "url", "original_url")
    truncated = candidates.withColumns(
        {name: substring(name, 1, _SAMPLE_SIZE) for name in unbounded_columns}
    )
    return [
        row.asDict() for row in truncated.orderBy("draw", "digest").take(max_samples)
    ]


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary, repeating the samples if there are too few for the trainer."""
    base_samples = samples or [b"WARC/1.1" + _BLANK_LINE]
    padded_samples = list(
        itertools.islice(
            itertools.cycle(base_samples), max(len(base_samples), _MIN_SAMPLES)
        )
    )
    return zstandard.train_dictionary(
        size, padded_samples, k=256, d=8, level=level
    ).as_bytes()


def _serialize_record(page: dict, captured_at: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original_id"]
    digest = bytes(page["digest"])
    is_revisit = original_id is not None and original_id != page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, page["url"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, page["original_url"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": original_id,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest.hex()} {url}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or UNKNOWN_URL, safe=string.punctuation)


def _decompress_frames(
    file: pa.NativeFile, file_name: str
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each frame after the dictionary."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        raise ValueError(f"{file_name} does not begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(file.read(size))
    )
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        offset = file.tell() - len(buffer)
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError(
                    f"{file_name} ends inside the record at offset {offset}"
                )
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        yield offset, b"".join(parts)


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if (
        is_response
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not have its digest"
        )
    page_id = fields.get("Page-ID")
    original_id = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": original_id and int(original_id),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )
