"""Align the tokens of two tokenizers over the same text.

Both token lists spell the same bytes, so a token is known by the byte at which
it ends. A dictionary from end to index is built for either list; the ends that
both have cut the lists into groups of tokens that spell the same bytes, and
within a group tokens link where their bytes overlap.

How many documents hold a link is counted over the corpus. Documents are then
judged by these counts in blocks: a block asks once for each link that any of
its documents holds, so a link that nearly every document holds is looked up
once a block.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.byte_tokens import SPLIT_PATTERN
from tidewater.llm.storage import vocabulary_path
from tidewater.llm.word_tokens import visible_bytes
from tidewater.session import read_table, ship_package, stored

# Documents whose groups take about this many characters as text are judged together.
BLOCK_CHARACTERS = 32 << 20

# Scripts whose characters every regex library sorts into the same classes.
_OTHER_SCRIPT = re.compile("[^\x00-ɏ\u2010-\u2027\u0400-\u045fぁ-ゖァ-ヺ一-龥]")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
ALIGNED = COUNTED + ", groups string, groups_sha256 string, block long, links binary, times binary"


def common_slices(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group stops in either token list, given the byte at which
    every token ends. Both lists end at the same byte."""
    after_a = dict(zip(ends_a.tolist(), count(1)))
    met = np.fromiter(map(after_a.get, ends_b.tolist(), repeat(0)), dtype=np.int64, count=len(ends_b))
    common = np.flatnonzero(met)
    return met[common], common + 1


def overlapping(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens with common bytes. Two neighbouring ends of
    either list enclose bytes of just one such pair, and every pair has one such
    stretch; the ends that both lists have keep the pairs of a group together."""
    ends = np.union1d(ends_a, ends_b)
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


class TokenAligner:
    """Aligns texts between a byte-level vocabulary (A) and a SentencePiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True  # their strings inside a text are ordinary text
        self._b = SentencePieceProcessor(model_file=path_b)
        visible = visible_bytes()
        byte_of = {chr(visible.get(b, b)): b for b in range(256)}
        vocabulary = self._a.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self._bytes_a[number] = bytes(map(byte_of.get, token)) if byte_of.keys() >= set(token) else token.encode()
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
                         for p in pieces]
        self._sizes_a, self._sizes_b = (np.array(list(map(len, b))) for b in (self._bytes_a, self._bytes_b))
        self._shown = np.array([f"{i}{mark}" for i in range(max(len(self._bytes_a), len(pieces))) for mark in ",|;"], object)
        # merges in order of their ids: then the ids serve as ranks for a faster encoder
        merges = [pair if isinstance(pair, str) else " ".join(pair)
                  for pair in json.loads(self._a.to_str())["model"]["merges"]]
        merged = [vocabulary.get(pair.replace(" ", "")) for pair in merges]
        special = {token.content for token in self._a.get_added_tokens_decoder().values()}
        self._fast = merged == sorted(merged) and Encoding(
            "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={self._bytes_a[i]: i for token, i in vocabulary.items() if token not in special})

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and the text, by A and by B; both empty if either
        don't spell it."""
        a = b = []
        if text:
            spaced = " " + text
            if self._fast and not _OTHER_SCRIPT.search(text):
                a = self._fast.encode_ordinary(spaced)
            else:
                a = self._a.encode(spaced, add_special_tokens=False).ids
            b = self._b.encode(text)  # adds the space itself
            if not (b"".join(map(self._bytes_a.__getitem__, a)) == b"".join(map(self._bytes_b.__getitem__, b))
                    == spaced.encode()):
                a = b = []
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray]:
        """Number of groups, the groups as text, and each link as one number (A id
        in its upper half)."""
        if not len(a):
            return 0, "", a
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        stop_a, stop_b = common_slices(ends_a, ends_b)
        # a group's A ids stand before its B ids
        shown = np.empty(len(a) + len(b), dtype=np.int64)
        shown[np.arange(len(a)) + np.repeat(np.append(0, stop_b[:-1]), np.diff(stop_a, prepend=0))] = 3 * a
        shown[np.arange(len(b)) + np.repeat(stop_a, np.diff(stop_b, prepend=0))] = 3 * b
        shown[stop_a + np.append(0, stop_b[:-1]) - 1] += 1
        shown[stop_a + stop_b - 1] += 2
        i, j = overlapping(ends_a, ends_b)
        return len(stop_a), "".join(self._shown[shown].tolist())[:-1], a[i] << 32 | b[j]


@lru_cache(maxsize=1)
def token_aligner(path_a: str, path_b: str) -> TokenAligner:
    """The worker's aligner for two vocabularies, kept between tasks."""
    return TokenAligner(path_a, path_b)


def align_documents(documents: DataFrame, path_a: str, path_b: str, with_groups: bool = True) -> DataFrame:
    """One row per document: ``n_a``, ``n_b`` (ids), ``n_groups``, ``n_links``,
    ``groups`` (A ids, a bar and B ids of each group, groups apart by
    semicolons; null unless ``with_groups``), their SHA-256, and the distinct
    ``links`` (A id in the upper half of a long) with how many ``times`` each
    occurs. A text that is null, empty or not spelled by the ids of both has
    zeros and no groups. ``block`` numbers runs of neighbouring documents.
    Columns other than ``doc_id`` and ``text`` are ignored."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(path_a, path_b)
        read = 0
        for batch in batches:
            rows = []
            for number, text, part in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                a, b = aligner.encode(text.as_py())
                n_groups, groups, links = aligner.align(a, b)
                distinct, times = np.unique(links, return_counts=True)
                rows.append((number, len(a), len(b), n_groups, len(links), groups if with_groups else None,
                             hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                             (part << 32) + read // BLOCK_CHARACTERS, distinct.tobytes(), times.astype(np.uint32).tobytes()))
                read += len(groups)
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.int64()] + [pa.binary()] * 2
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                  [column.split()[0] for column in ALIGNED.split(", ")])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.spark_partition_id().cast("long").alias("part")).mapInArrow(align, ALIGNED)


def _asked_links(aligned: DataFrame) -> DataFrame:
    """``block, link, documents``: in how many of a block's documents a link
    occurs. A block cut between tasks has a row from each of them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks):
                held = batch.column(1).filter(pa.array(blocks == block)).to_pylist()
                links, documents = np.unique(np.frombuffer(b"".join(held), dtype=np.int64), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(links), block)), pa.array(links), pa.array(documents)],
                                      ["block", "link", "documents"])

    return aligned.select("block", "links").mapInArrow(ask, "block long, link long, documents long")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add to the rows of ``align_documents`` what the whole corpus says about
    their links. A link's count is the number of documents that hold it.
    ``n_best`` is how many of a document's links have the highest count of all
    links of their A id, ``count_sum`` the sum of the counts."""
    aligned = stored(aligned, "aligned-documents")
    asked = stored(_asked_links(aligned), "asked-links")
    counts = asked.groupBy("link").agg(F.sum("documents").alias("count")).withColumn("id_a", F.shiftright("link", 32))
    highest = counts.groupBy("id_a").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "id_a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.select("block", "link").join(judged, "link")

    def judge(documents: pa.Table, answers: pa.Table) -> pa.Table:
        link = answers["link"].to_numpy()
        order = np.argsort(link)
        link, count = link[order], answers["count"].to_numpy()[order]
        best = answers["best"].to_numpy(zero_copy_only=False)[order]
        sums, bests = [], []
        for links, times in zip(documents["links"].to_pylist(), documents["times"].to_pylist()):
            at, times = np.searchsorted(link, np.frombuffer(links, dtype=np.int64)), np.frombuffer(times, dtype=np.uint32)
            sums.append(int(count[at] @ times.astype(np.int64)))
            bests.append(int(times[best[at]].sum()))
        return (documents.drop(["block", "links", "times"]).append_column("n_best", pa.array(bests, pa.int64()))
                .append_column("count_sum", pa.array(sums, pa.int64())))

    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        judge, COUNTED + ", groups string, groups_sha256 string, n_best long, count_sum long")


def aligned_tokens(spark: SparkSession, tables_dir: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Align all documents between two vocabularies and judge their links."""
    ship_package(spark)
    aligned = align_documents(read_table(spark, tables_dir, "documents", spread_out=True), path_a or vocabulary_path("byte_bpe_50k.json"),
                              path_b or vocabulary_path("piece_bpe_32k.model"), with_groups=False)
    return with_link_counts(aligned).drop("groups")
