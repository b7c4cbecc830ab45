"""Near-duplicate documents by SimHash fingerprints and anchor points.

Documents link when their 64-bit fingerprints differ in few bits. Finding the
links must not compare all fingerprints, so anchor points cover the space: the
codewords of a covering code, of which some codeword lies within the covering
radius of every value. Two values that differ in at most t bits meet at the
anchor next to either of them if each value is copied to every anchor within
the covering radius plus t. Fingerprints are then compared per anchor.

One code over all 64 bits would need hundreds of copies of each fingerprint. Of
k differing bits, however, one half of the fingerprint holds at most k / 2, so
each 32-bit half has anchors of its own and t is k / 2 there: about ten copies
per half for k = 3. The code of a half joins a binary Golay code (23 bits,
radius 3), a Hamming code (7 bits, radius 1) and two plain bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import component_roots
from tidewater.session import read_table, ship_package, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 17
ROWS_AT_ONCE = 1 << 18

# Bits, generator polynomial and covering radius of the codes side by side in a half.
CODES = ((23, 0b110001110101, 3), (7, 0b1011, 1), (1, 1, 0), (1, 1, 0))
# Anchors with more fingerprints than this are searched breadth first.
FEW = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the shingles' hashes. Words
    are runs of anything but ASCII white space, lower-cased within ASCII;
    a text shorter than a shingle is one shingle, a text without words has
    the fingerprint zero."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle_words - 1]
        if count == 1:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def document_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of each document's whole text;
    a null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes(), shingle_words) if t.is_valid else 0
                      for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, dtype=np.uint64).view(np.int64))],
                                  ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        hashed, "doc_id long, fingerprint long")


@lru_cache(maxsize=4)
def _anchor_steps(excess: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How to get from a 32-bit value to its anchors: the syndrome that each bit
    adds, and for each syndrome the bit patterns that turn a value into an
    anchor while exceeding the codes' radii by at most ``excess`` bits."""
    bit_syndromes: list[int] = []
    patterns = [(0, 0, 0)]  # bits, syndrome, excess
    shift = checks = 0
    for length, polynomial, radius in CODES:
        degree = polynomial.bit_length() - 1
        remainders = []
        value = 1
        for _ in range(length):
            value = value ^ polynomial if degree and value >> degree & 1 else value
            remainders.append(value if degree else 0)
            value <<= 1
        own = []
        for weight in range(min(length, radius + excess) + 1):
            for places in combinations(range(length), weight):
                syndrome = 0
                for place in places:
                    syndrome ^= remainders[place]
                own.append((sum(1 << p for p in places) << shift, syndrome << checks, max(0, weight - radius)))
        patterns = [(a | x, b | y, c + z) for a, b, c in patterns for x, y, z in own if c + z <= excess]
        bit_syndromes += [r << checks for r in remainders]
        shift, checks = shift + length, checks + degree
    table = np.array([p[:2] for p in patterns], dtype=np.int64)
    table = table[np.argsort(table[:, 1], kind="stable")]
    starts = np.searchsorted(table[:, 1], np.arange((1 << checks) + 1))
    return np.array(bit_syndromes, dtype=np.int64), table[:, 0], starts


def anchors(values: np.ndarray, excess: int) -> tuple[np.ndarray, np.ndarray]:
    """For 32-bit values, the row and the codeword of every anchor within the
    covering radius plus ``excess``."""
    bit_syndromes, patterns, starts = _anchor_steps(excess)
    syndromes = np.zeros(len(values), dtype=np.int64)
    for bit, syndrome in enumerate(bit_syndromes):
        syndromes ^= (values >> bit & 1) * syndrome
    sizes = starts[syndromes + 1] - starts[syndromes]
    rows = np.repeat(np.arange(len(values)), sizes)
    ends = np.cumsum(sizes)
    steps = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[syndromes] - ends + sizes, sizes)
    return rows, values[rows] ^ patterns[steps]


def _smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest item that the links reach."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _search(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect one anchor's fingerprints. What has been reached is
    not compared again, so dense groups cost far less than all their pairs."""
    waiting = np.arange(1, len(prints))
    left, right, frontier = [], [], [0]
    while len(waiting):
        if not frontier:
            frontier = [int(waiting[0])]
            waiting = waiting[1:]
            continue
        at = frontier.pop()
        near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_bits
        if near.any():
            found = waiting[near]
            waiting = waiting[~near]
            left.append(np.full(len(found), at))
            right.append(found)
            frontier.extend(found.tolist())
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def link_at_anchors(anchor: np.ndarray, prints: np.ndarray, nodes: np.ndarray,
                    max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the fingerprints of each anchor (rows sorted by it). Returns
    each linked node with the smallest node that these rows link it to."""
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(anchor)]]))
    left, right = [], []
    rest = np.repeat(np.where(sizes <= FEW, first + sizes, 0), sizes) - np.arange(len(anchor))
    rows = np.flatnonzero(rest > 1)
    step = 1
    while len(rows):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
        rows = rows[rest[rows] > step]
    for start, size in zip(first[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        a, b = _search(prints[start:start + size], max_bits)
        left.append(a + start)
        right.append(b + start)
    none = np.empty(0, dtype=np.int64)
    left, right = np.concatenate([none, *left]), np.concatenate([none, *right])
    known, at = np.unique(np.concatenate([nodes[left], nodes[right]]), return_inverse=True)
    roots = _smallest_linked(len(known), at[:len(left)], at[len(left):])
    linked = np.flatnonzero(roots != np.arange(len(known)))
    return known[linked], known[roots[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node, root``: links that connect all fingerprints differing in at most
    ``max_bits`` bits. ``prints`` holds distinct ``fingerprint, node`` pairs of
    longs. An anchor's rows of 24 bytes are held by one task."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for half in (0, 1):
                rows, codewords = anchors(values >> 32 * half & 0xFFFFFFFF, max_bits // 2)
                yield pa.record_batch([pa.array(codewords | half << 32), pa.array(values[rows]), pa.array(nodes[rows])],
                                      ["anchor", "fingerprint", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, values, nodes in _whole_anchors(batches):
            found, roots = link_at_anchors(anchor, values.view(np.uint64), nodes, max_bits)
            yield pa.record_batch([pa.array(found), pa.array(roots)], ["node", "root"])

    visits = prints.select("fingerprint", "node").mapInArrow(visit, "anchor long, fingerprint long, node long")
    return visits.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "node long, root long")


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Sorted batches regrouped so that no anchor is cut."""
    held: list[list[np.ndarray]] = []
    count = 0
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        count += len(batch)
        if count >= ROWS_AT_ONCE:
            columns = [np.concatenate(parts) for parts in zip(*held)]
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                yield [column[:cut] for column in columns]
            held = [[column[cut:] for column in columns]]
            count = 0
    if held and sum(len(part[0]) for part in held):
        yield [np.concatenate(parts) for parts in zip(*held)]


def near_copy_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` that links reach, for every document. Documents without words
    share the fingerprint zero and link like others. Equal fingerprints are
    compared once. Other columns are ignored."""
    prints = stored(document_fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct.where("node is not null"), max_bits))
    groups = distinct.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints link at three or fewer bits."""
    ship_package(spark)
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
