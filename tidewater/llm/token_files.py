"""Token-id files: patched frame-of-reference blocks with their starts indexed.

A file is a run of segments, each followed by a line feed:

    4 bytes  b"TIDS"
    uint32   documents, uint32 blocks, uint64 ids
    int64    doc_id of each document (the smallest int64 stands for null)
    uint64   ids of each document
    uint64   byte at which each block starts, counted from the first block
    blocks   uint32 minimum, uint8 width, uint16 exceptions, the packed values,
             uint16 positions and uint32 full values of the exceptions

All numbers are little-endian. A block holds 1,024 ids (the last one is filled
up with its minimum). Each id less the block's minimum is cut to ``width`` bits;
64 of them take ``width`` words of 64 bits. The width is the least that holds
the values up to a percentile of the block; the larger ones are exceptions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import BLOB_END, read_blobs, vocabulary_path, write_blobs
from tidewater.llm.word_tokens import encoded_documents, word_encoder
from tidewater.session import read_table, shared_folder, ship_package, stored

BLOCK = 1024
PERCENTILE = 0.99
IDS_PER_SEGMENT = 1 << 20
NULL_ID = -(1 << 63)
_HEAD = struct.Struct("<4sIIQ")
_BLOCK_HEAD = struct.Struct("<IBH")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values of ``width`` bits as rows of 64-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T).astype(np.uint64)
    words = np.zeros((width, lanes.shape[1]), dtype=np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The reverse of ``_pack``."""
    columns = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes = np.empty((64, columns.shape[1]), dtype=np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        lanes[lane] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[lane] |= columns[word + 1] << np.uint64(64 - shift)
    lanes &= np.uint64((1 << width) - 1)
    return np.ascontiguousarray(lanes.T).reshape(len(words), BLOCK).astype(np.uint32)


def encode_blocks(ids: np.ndarray, percentile: float = PERCENTILE) -> tuple[list[bytes], np.ndarray]:
    """The blocks of ``ids`` and the byte at which each of them starts."""
    rows = -(-len(ids) // BLOCK)
    values = np.full(rows * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    values[: len(ids)] = ids
    values = values.reshape(rows, BLOCK)
    low = values.min(axis=1) if rows else values[:, :0].sum(axis=1)
    values -= low[:, None].astype(np.uint32)
    rank = min(BLOCK - 1, int(BLOCK * percentile))
    typical = np.partition(values, rank, axis=1)[:, rank].astype(np.float64) if rows else low
    widths = np.maximum(1, np.ceil(np.log2(typical + 1))).astype(int)
    blocks: list[bytes] = [b""] * rows
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        mask = np.uint32((1 << int(width)) - 1)
        packed = _pack(values[chosen] & mask, int(width))
        large = values[chosen] > mask
        for at, words, odd in zip(chosen, packed, large):
            where = np.flatnonzero(odd)
            blocks[at] = b"".join([_BLOCK_HEAD.pack(int(low[at]), int(width), len(where)), words.astype("<u8").tobytes(),
                                   where.astype("<u2").tobytes(), values[at][where].astype("<u4").tobytes()])
    sizes = np.fromiter(map(len, blocks), dtype=np.int64, count=rows)
    return blocks, np.cumsum(sizes) - sizes


def decode_blocks(data: memoryview, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks that start at ``starts``."""
    values = np.empty((len(starts), BLOCK), dtype=np.uint32)
    heads = [_BLOCK_HEAD.unpack_from(data, int(start)) for start in starts]
    widths = np.array([head[1] for head in heads], dtype=int)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        size = BLOCK // 64 * int(width)
        words = np.stack([np.frombuffer(data, "<u8", size, int(starts[at]) + _BLOCK_HEAD.size) for at in chosen])
        values[chosen] = _unpack(words, int(width))
    for at, (low, width, odd) in enumerate(heads):
        if odd:
            after = int(starts[at]) + _BLOCK_HEAD.size + BLOCK // 8 * width
            where = np.frombuffer(data, "<u2", odd, after)
            values[at][where] = np.frombuffer(data, "<u4", odd, after + 2 * odd)
        values[at] += np.uint32(low)
    return values.reshape(-1)[:count]


def encode_segment(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    ids = np.concatenate(documents) if documents else np.empty(0, dtype=np.uint32)
    blocks, starts = encode_blocks(ids)
    names = np.array([NULL_ID if i is None else i for i in doc_ids], dtype="<i8")
    sizes = np.array([len(d) for d in documents], dtype="<u8")
    return b"".join([_HEAD.pack(b"TIDS", len(documents), len(blocks), len(ids)), names.tobytes(), sizes.tobytes(),
                     starts.astype("<u8").tobytes(), *blocks])


def decode_segments(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """doc_ids, sizes and ids of each segment of a file."""
    view, at = memoryview(data), 0
    while at < len(view):
        magic, documents, blocks, count = _HEAD.unpack_from(view, at)
        if magic != b"TIDS":
            raise ValueError(f"no token segment at byte {at}")
        at += _HEAD.size
        names = np.frombuffer(view, "<i8", documents, at)
        sizes = np.frombuffer(view, "<u8", documents, at + 8 * documents).astype(np.int64)
        starts = np.frombuffer(view, "<u8", blocks, at + 16 * documents)
        at += 16 * documents + 8 * blocks
        yield names, sizes, decode_blocks(view[at:], starts, count)
        if blocks:
            _, width, odd = _BLOCK_HEAD.unpack_from(view, at + int(starts[-1]))
            at += int(starts[-1]) + _BLOCK_HEAD.size + BLOCK // 8 * width + 6 * odd
        at += len(BLOB_END)


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode each document's whole text, append ``end_id`` and write the ids
    in ascending order of ``doc_id`` (null first; equal ids by text). A null
    text is an empty one. Only ``doc_id`` and ``text`` are read."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[int | None] = []
        waiting: list[np.ndarray] = []
        count = 0
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoded_documents(batch.column(1), tokenizer_path, end_id)):
                names.append(name)
                waiting.append(ids)
                count += len(ids)
                if count >= IDS_PER_SEGMENT:
                    yield pa.record_batch([pa.array([encode_segment(names, waiting)], pa.binary())], ["segment"])
                    names, waiting, count = [], [], 0
        if names:
            yield pa.record_batch([pa.array([encode_segment(names, waiting)], pa.binary())], ["segment"])
        word_encoder(tokenizer_path).forget()

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    write_blobs(ordered.mapInArrow(segments, "segment binary"), "segment", folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_number int, position long, doc_id long, ids binary``: one row per
    document with its ids as little-endian unsigned 32-bit integers and the
    number of ids before it in its file."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                position = 0
                for names, sizes, ids in decode_segments(content.as_buffer()):
                    ends = np.cumsum(sizes)
                    raw = pa.py_buffer(np.ascontiguousarray(ids.astype("<u4", copy=False)))
                    offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                    yield pa.record_batch([
                        pa.array(np.full(len(names), number, dtype=np.int32)), pa.array(position + ends - sizes),
                        pa.array(names, mask=names == NULL_ID),
                        pa.Array.from_buffers(pa.binary(), len(names), [None, offsets, raw])],
                        ["file_number", "position", "doc_id", "ids"])
                    position += int(ends[-1])

    return read_blobs(spark, folder).mapInArrow(
        documents, "file_number int, position long, doc_id long, ids binary")


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token-id files and describe what the files hold:
    ``doc_id, start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids_crc32``."""
    ship_package(spark)
    folder = shared_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder,
                      tokenizer_path or vocabulary_path("word_bpe_49k.json"))
    rows = stored(read_token_files(spark, folder).select(
        "file_number", "position", "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-digests")
    # one row per file, so this window sees few rows
    before = F.sum("n_ids").over(Window.orderBy("file_number")) - F.col("n_ids")
    files = rows.groupBy("file_number").agg(F.sum("n_tokens").alias("n_ids")).select(
        "file_number", before.alias("before"))
    return rows.join(files, "file_number").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32")
