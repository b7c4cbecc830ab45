"""Exact deduplication with counting quotient filters.

Each partition builds a counting quotient filter of its documents'
fingerprints. A fingerprint's high bits, the quotient, are not stored but name
the run that its remaining bits belong to. Remainders are sorted within a run
and carry a count, so filters merge without loss by merging sorted remainders.
The merged filter gives the fingerprints with a count above one. Only documents
with those go on to byte verification, which groups them by their full text;
all others are unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, ship_package, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Filters are merged in regions of neighbouring runs, each by one task: 256
# regions, or more so that none holds much over this many fingerprints.
REGION_BITS = 8
REGION_FINGERPRINTS = 1 << 20
RUN_BITS = 8
# So many repeated fingerprints (some 64 MB) are sent to every task at most.
# With more, all texts are dealt by fingerprint to meet them.
BROADCAST_FINGERPRINTS = 1 << 21


class QuotientFilter(NamedTuple):
    """``runs`` holds the number of remainders of each quotient."""

    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    def quotients(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.runs)), self.runs)


def build_filter(fingerprints: np.ndarray, quotient_bits: int) -> QuotientFilter:
    """The filter of unsigned 64-bit fingerprints."""
    values, counts = np.unique(fingerprints, return_counts=True)
    rest = np.uint64(64 - quotient_bits)
    return QuotientFilter(np.bincount((values >> rest).astype(np.int64), minlength=1 << quotient_bits),
                          values & np.uint64((1 << int(rest)) - 1), counts)


def merge_filters(filters: list[QuotientFilter]) -> QuotientFilter:
    """The filter of all the filters' entries: runs of the same quotient become
    one with its remainders in order, and counts of equal remainders add up."""
    quotients = np.concatenate([f.quotients() for f in filters])
    remainders, counts = (np.concatenate(part) for part in list(zip(*filters))[1:])
    order = np.lexsort((remainders, quotients))
    quotients, remainders, counts = quotients[order], remainders[order], counts[order]
    first = np.flatnonzero((np.diff(quotients, prepend=-1) != 0) | np.append(True, remainders[1:] != remainders[:-1])[:len(order)])
    return QuotientFilter(np.bincount(quotients[first], minlength=len(filters[0].runs)), remainders[first],
                          np.add.reduceat(counts, first) if len(first) else counts)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint`` (long): those of the only column that occur repeatedly."""
    wanted = (fingerprints.count() // REGION_FINGERPRINTS).bit_length()
    region_bits = max(REGION_BITS, wanted)
    quotient_bits = region_bits + RUN_BITS

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(0).to_numpy().view(np.uint64) for batch in batches]
        built = build_filter(np.concatenate([*parts, np.empty(0, np.uint64)]), quotient_bits)
        ends = np.cumsum(built.runs.reshape(-1, 1 << RUN_BITS).sum(axis=1))
        rows = [(region, built.runs[region << RUN_BITS:region + 1 << RUN_BITS].astype(np.int64).tobytes(),
                 built.remainders[start:end].tobytes(), built.counts[start:end].astype(np.int64).tobytes())
                for region, (start, end) in enumerate(zip(np.append(0, ends), ends)) if start < end]
        if rows:
            yield pa.record_batch([pa.array(column) for column in zip(*rows)], ["region", "runs", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        merged = merge_filters([QuotientFilter(np.frombuffer(runs, np.int64), np.frombuffer(rest, np.uint64), np.frombuffer(n, np.int64))
                                for runs, rest, n in zip(*(table[c].to_pylist() for c in ("runs", "remainders", "counts")))])
        quotients = merged.quotients() + (table["region"][0].as_py() << RUN_BITS)
        values = quotients.astype(np.uint64) << np.uint64(64 - quotient_bits) | merged.remainders
        return pa.table({"fingerprint": values[merged.counts > 1].view(np.int64)})

    return (fingerprints.mapInArrow(filters, "region long, runs binary, remainders binary, counts binary")
            .groupBy("region").applyInArrow(merge, "fingerprint long"))


def normalised(text: Column) -> Column:
    """The text without ASCII white space: copies agree in it. A null text is an
    empty one."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _fingerprint(sha256: Column, bits: int) -> Column:
    """The first ``bits`` bits of a hexadecimal digest as a long, which is filled
    up with zeros."""
    high, low = (F.conv(F.substring(sha256, at, 8), 16, 10).cast("long") for at in (1, 9))
    return F.shiftleft(high, 32).bitwiseOR(low).bitwiseAND(F.lit(-1 << 64 - bits))


def _verified_groups(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """``text_sha256, keep_id, group_size`` of the texts that occur repeatedly,
    byte for byte, among those with the ``repeated`` fingerprints."""
    if repeated.count() <= BROADCAST_FINGERPRINTS:
        repeated = F.broadcast(repeated)
    # counted before the shuffle, so a text that many documents share travels once per task
    same = texts.join(repeated, "fingerprint", "left_semi").groupBy("bytes", "text_sha256", "n_chars").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    longest = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "first_id"))
    groups = same.groupBy("bytes", "text_sha256").agg(F.sum("n").alias("group_size"), longest.alias("best"))
    return groups.where("group_size > 1").select("text_sha256", F.col("best.first_id").alias("keep_id"), "group_size")


def copy_groups(documents: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when they agree after removing ASCII white space. Of equal
    texts the one with the most code points stays, then the smallest
    ``doc_id``. Null texts equal empty ones. Rows that repeat a ``doc_id`` with
    the same text count as copies of each other and are all marked as kept if
    that id stays. Other columns are ignored. Fewer ``fingerprint_bits`` send
    more unique documents to verification and change no result."""
    sha256 = F.sha2(F.col("bytes"), 256)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).cast("binary").alias("bytes"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")).withColumn("text_sha256", sha256).withColumn(
        "fingerprint", _fingerprint(F.col("text_sha256"), fingerprint_bits))
    digests = stored(texts.drop("bytes"), "document-digests")
    repeated = stored(repeated_fingerprints(digests.select("fingerprint")), "repeated-fingerprints")
    groups = stored(_verified_groups(texts, repeated), "copy-groups")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    ship_package(spark)
    return copy_groups(read_table(spark, tables_dir, "documents"))
