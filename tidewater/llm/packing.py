"""Pack documents into as few fixed-length training sequences as possible.

Documents are cut into pieces only where they are longer than a sequence.
Pieces are dealt over partitions, each packed best-fit decreasing. A lower
bound from dual-feasible functions shows which partitions no packing could
improve. The others, and every partition's emptiest sequence, give up their
pieces, which are dealt anew over fewer partitions and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import vocabulary_path
from tidewater.llm.word_tokens import encoded_documents, word_encoder
from tidewater.session import read_table, ship_package, stored

SEQUENCE_TOKENS = 4096
PIECES_PER_PARTITION = 20_000
# Each round needs a number in the ids of its sequences.
REPACKING_ROUNDS = 127

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_COLUMNS = PIECE_COLUMNS + ", sequence_id long, offset long"


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item. Bins are kept by free space; the bits of
    ``spaces`` say which amounts of free space occur."""
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, used
            used += 1
        bins[item], offsets[item] = chosen, capacity - space
        left = space - length
        if left:
            by_space[left].append(chosen)
            spaces |= 1 << left
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest bins that any packing needs, by dual-feasible functions.

    For a threshold t up to half the capacity, items longer than ``capacity - t``
    count as a whole bin and items shorter than t as nothing. A second family
    rounds each length to a multiple of capacity / k, exact multiples kept.
    Neither lets the items of one bin sum to more than that bin."""
    if not len(lengths):
        return 0
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int(lengths.sum()) // capacity)
    upto = np.concatenate([[0], np.cumsum(sizes * counts)])
    number = np.concatenate([[0], np.cumsum(counts)])
    thresholds = np.unique(np.concatenate([sizes[2 * sizes <= capacity], capacity + 1 - sizes[2 * sizes > capacity]]))
    thresholds = thresholds[(thresholds >= 1) & (2 * thresholds <= capacity)]
    if len(thresholds):
        short = np.searchsorted(sizes, thresholds)
        whole = np.searchsorted(sizes, capacity - thresholds, side="right")
        need = capacity * (number[-1] - number[whole]) + upto[whole] - upto[short]
        best = max(best, int(-(-need.max() // capacity)))
    for k in range(1, 101):
        scaled = sizes * (k + 1)
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    return best


def document_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                    end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids with the
    end id, cut at every ``capacity`` ids. A null text is an empty one."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, ids in zip(batch.column(0).to_pylist(), encoded_documents(batch.column(1), tokenizer_path, end_id)):
                for number, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((name, number, start, len(part), zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])
        word_encoder(tokenizer_path).forget()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECE_COLUMNS)


def _packed(pieces: DataFrame, partitions: int, seed: int, capacity: int) -> DataFrame:
    """Deal the pieces over partitions and pack each of them. ``settled`` is
    false for the sequences that a further round may do without."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths).astype(np.int64)
        settled = np.ones(len(filled), dtype=bool)
        if len(filled) > lower_bound(lengths, capacity):
            settled[filled < capacity] = False
        elif filled.min() < capacity:
            settled[np.argmin(filled)] = False
        first = (seed << 56) + (table["part"][0].as_py() << 32)
        return (table.drop(["part"]).append_column("sequence_id", pa.array(first + bins))
                .append_column("offset", pa.array(offsets)).append_column("settled", pa.array(settled[bins])))

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(seed)), F.lit(partitions)).cast("int")
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(pack, PACKED_COLUMNS + ", settled boolean")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_partition: int = PIECES_PER_PARTITION,
                rounds: int = REPACKING_ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (columns as those of
    ``document_pieces``; lengths from 1 to ``capacity``). The pieces of a
    sequence follow each other without gaps. Repacking goes on until a round needs
    as many sequences as it dissolved; those then stay as they were. Repeated
    rows are pieces of their own."""
    columns = pieces.columns
    placed, waiting, dissolved = None, pieces, None
    for seed in range(rounds + 1):
        partitions = max(1, -(-waiting.count() // per_partition))
        packed = stored(_packed(waiting, partitions, seed, capacity), "packed-pieces")
        if dissolved is not None and _sequences(packed) >= _sequences(dissolved):
            break
        settled = packed.where("settled")
        placed = settled if placed is None else placed.unionByName(settled)
        dissolved = packed.where("not settled")
        waiting = dissolved.select(columns)
    return placed.unionByName(dissolved).drop("settled")


def _sequences(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece of every document: where it lies in which sequence."""
    pieces = stored(document_pieces(documents, tokenizer_path or vocabulary_path("word_bpe_49k.json")),
                    "document-pieces")
    return pack_pieces(pieces)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    ship_package(spark)
    return pack_documents(read_table(spark, tables_dir, "documents"))
