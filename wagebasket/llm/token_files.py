"""Read and write token ids as entropy-coded binary files with block-level random access.

A ``.rans`` file contains whole documents. All numbers are little-endian::

    header        "RANS", version, the sizes of the three tables, and their CRC-32
    frequencies   each distinct token id and its slot count; computed per file, shared by all blocks
    documents     each document's id and token count
    checkpoints   each block's word count, token id CRC-32, and rANS lane states
    words         the encoded blocks as 32-bit words

A per-file frequency table lets the corpus be tokenized and written in one pass, and makes every
file self-contained.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wagebasket.llm.batches import pack_binary_rows, split_batches_by_bytes
from wagebasket.llm.columns import text_or_empty
from wagebasket.llm.frames import with_global_running_total, estimate_task_count
from wagebasket.llm.rans import (
    BLOCK_TOKENS,
    LANES,
    decode_blocks,
    encode_blocks,
    build_frequency_table,
)
from wagebasket.llm.task_files import (
    commit_manifest,
    create_file,
    new_file_name,
    open_file,
    prepare_folder,
    read_manifest,
)
from wagebasket.llm.tokenizing import (
    STORED_BYTES_PER_TASK,
    TextEncoder,
    broadcast_tokenizer,
)
from wagebasket.session import tuned

_MANIFEST_SCHEMA = (
    "task int, part int, file string, n_documents long, n_tokens long, n_bytes long"
)

_MAGIC, _VERSION = b"RANS", 1
_HEADER_FORMAT = "<4sIIIII"
_FREQUENCY_DTYPE = np.dtype([("id", "<u4"), ("slots", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [("n_words", "<u4"), ("crc", "<u4"), ("states", "<u8", LANES)]
)

_TOKENS_PER_BATCH = 128 * BLOCK_TOKENS

# Keep Arrow batches small: sending one to Python creates several copies, all outside the JVM heap.
_BATCH_BYTES = 3 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 24,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write tokenized documents in ascending document id order and return the manifest.

    ``end_id`` is appended to each document. A file rolls over after the batch that brings it to at
    least ``file_tokens``, which bounds task memory. Null or empty text produces only ``end_id``,
    and long text spans blocks. Null document ids sort last. Rows with duplicate ids are all
    written, ordered by text hash. Empty input produces no files. Other columns are ignored.
    """
    location = prepare_folder(docs.sparkSession, folder)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        contents = _iter_file_contents(
            batches, TextEncoder(tokenizer.value), end_id, file_tokens
        )
        for part, (n_documents, n_tokens, sections) in enumerate(contents):
            file_name = new_file_name(partition_id, part, ".rans")
            with create_file(location, file_name) as file:
                n_bytes = sum(map(file.write, sections))
            file_info = {
                "task": np.int32([partition_id]),
                "part": np.int32([part]),
                "file": [file_name],
            }
            sizes = {
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
                "n_bytes": [n_bytes],
            }
            yield pa.record_batch(file_info | sizes)

    text = text_or_empty(text_column)
    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text.alias("text"),
        xxhash64(text).alias("text_hash"),
        # Lets range partitioning split a large group of identical rows across tasks.
        spark_partition_id().alias("origin"),
    )
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    partitioned = rows.repartitionByRange(
        estimate_task_count(docs, STORED_BYTES_PER_TASK), *sort_keys
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    with tuned(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        return commit_manifest(
            ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder
        )


def read_token_files(
    spark: SparkSession, folder: str, split_tokens: int = _TOKENS_PER_BATCH
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    Files are read in splits of ``split_tokens``: each task handles the documents that start in its
    split and reads only their blocks. A checksum mismatch in a table or block raises an error.
    """
    manifest, location = read_manifest(spark, folder, _MANIFEST_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, file_start, split_start in zip(*batch.to_pydict().values()):
                with open_file(location, file_name) as file:
                    yield from _read_split(
                        file,
                        file_name,
                        file_start,
                        split_start,
                        split_start + split_tokens,
                    )

    split_starts = sequence(lit(0), col("n_tokens") - 1, lit(split_tokens))
    splits = with_global_running_total(manifest, ["task", "part"], "n_tokens").select(
        "file",
        expr("running_total - n_tokens AS file_start"),
        explode(split_starts).alias("first"),
    )
    n_splits = manifest.select(F.sum(F.size(split_starts))).first()[0] or 1
    return splits.repartition(n_splits).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    file_tokens: int,
) -> Iterator[tuple[int, int, Iterator[bytes]]]:
    """Yield the document count, token count and encoded sections of each file a task writes.

    Token ids are buffered in the smallest dtype that fits and freed once the sections are consumed.
    """
    document_buffer, token_buffer = [], []

    def flush() -> tuple[int, int, Iterator[bytes]]:
        # Arrow's pool retains memory freed after tokenization, making it unavailable to NumPy.
        pa.default_memory_pool().release_unused()
        arrays = np.concatenate(document_buffer), np.concatenate(token_buffer)
        document_buffer.clear()
        token_buffer.clear()
        return *map(len, arrays), _encode_file_sections(*arrays)

    for batch in split_batches_by_bytes(batches, ["text"]):
        token_ids, lengths = encoder.encode(batch["text"])
        entries = np.empty(len(batch), _DOCUMENT_DTYPE)
        entries["id"], entries["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        entries["n_tokens"] = lengths + 1
        document_buffer.append(entries)
        token_buffer.append(
            _downcast_ids(np.insert(token_ids, np.cumsum(lengths), end_id))
        )
        if sum(map(len, token_buffer)) >= file_tokens:
            yield flush()
    if token_buffer:
        yield flush()


def _downcast_ids(ids: np.ndarray) -> np.ndarray:
    return ids.astype(np.min_scalar_type(ids.max()))


def _encode_file_sections(documents: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    chunks = _split_into_chunks(ids, _TOKENS_PER_BATCH)
    vocab_size = int(ids.max()) + 1
    slots = build_frequency_table(
        sum(np.bincount(chunk, minlength=vocab_size) for chunk in chunks)
    )
    encoded_chunks = (encode_blocks(chunk.astype("<u4"), slots) for chunk in chunks)
    words, word_counts, states = zip(*encoded_chunks)

    frequencies = np.empty(np.count_nonzero(slots), _FREQUENCY_DTYPE)
    frequencies["id"], frequencies["slots"] = np.flatnonzero(slots), slots[slots > 0]
    checkpoints = np.empty(sum(map(len, states)), _CHECKPOINT_DTYPE)
    checkpoints["n_words"], checkpoints["crc"] = np.concatenate(
        word_counts
    ), _block_crcs(ids)
    checkpoints["states"] = np.concatenate(states)

    tables = (frequencies, documents, checkpoints)
    table_bytes = b"".join(table.tobytes() for table in tables)
    yield struct.pack(
        _HEADER_FORMAT, _MAGIC, _VERSION, *map(len, tables), zlib.crc32(table_bytes)
    )
    yield table_bytes
    yield from (chunk.tobytes() for chunk in words)


def _read_tables(file: pa.NativeFile, file_name: str) -> list[np.ndarray]:
    magic, version, *sizes, crc = struct.unpack(
        _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
    )
    if (magic, version) != (_MAGIC, _VERSION):
        raise ValueError(f"{file_name} is not a token file of version {_VERSION}")
    dtypes = (_FREQUENCY_DTYPE, _DOCUMENT_DTYPE, _CHECKPOINT_DTYPE)
    buffers = [file.read(size * dtype.itemsize) for size, dtype in zip(sizes, dtypes)]
    if zlib.crc32(b"".join(buffers)) != crc:
        raise ValueError(f"The tables of {file_name} fail their checksum")
    return list(map(np.frombuffer, buffers, dtypes))


def _read_split(
    file: pa.NativeFile,
    file_name: str,
    file_start: int,
    split_start: int,
    split_end: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the documents whose token offset in the file is in ``[split_start, split_end)``."""
    frequencies, documents, checkpoints = _read_tables(file, file_name)
    offsets = np.concatenate([[0], np.cumsum(documents["n_tokens"], dtype=np.int64)])
    start_doc, end_doc = np.searchsorted(offsets[:-1], [split_start, split_end])
    if start_doc == end_doc:
        return

    first_block = offsets[start_doc] // BLOCK_TOKENS
    blocks = checkpoints[first_block : (offsets[end_doc] - 1) // BLOCK_TOKENS + 1]
    file.seek(file.tell() + 4 * int(checkpoints["n_words"][:first_block].sum()))
    words = np.frombuffer(file.read(4 * int(blocks["n_words"].sum())), "<u4")
    slots = np.zeros(int(frequencies["id"][-1]) + 1, np.int64)
    slots[frequencies["id"]] = frequencies["slots"]

    base_offset = first_block * BLOCK_TOKENS
    ids = decode_blocks(words, blocks["n_words"], blocks["states"], slots)[
        : offsets[-1] - base_offset
    ]
    if _block_crcs(ids) != blocks["crc"].tolist():
        raise ValueError(f"A block of {file_name} fails its checksum")

    split_docs = documents[start_doc:end_doc]
    lengths = np.diff(offsets[start_doc : end_doc + 1])
    yield pa.record_batch(
        {
            "doc_id": pa.array(split_docs["id"].copy(), mask=~split_docs["has_id"]),
            "start": file_start + offsets[start_doc:end_doc],
            "n_tokens": lengths,
            "ids": pack_binary_rows(
                ids[offsets[start_doc] - base_offset : offsets[end_doc] - base_offset],
                lengths,
            ),
        }
    )


def _split_into_chunks(ids: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(ids, range(size, len(ids), size))


def _block_crcs(ids: np.ndarray) -> list[int]:
    return [
        zlib.crc32(block.astype("<u4"))
        for block in _split_into_chunks(ids, BLOCK_TOKENS)
    ]
