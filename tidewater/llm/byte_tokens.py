"""Byte-level BPE of whole texts by tree reduction, and its reverse.

A text is halved until the parts are short, the parts are encoded on their own,
and neighbours are joined up the tree. Only tokens near a seam can change: the
join re-encodes a window around it that starts and ends where a match of the
split pattern must end, whatever stands around it. A character that is no white
space followed by one that is white space is such a place, because the pattern
takes white space only at a match's start; so is a letter before a punctuation
mark, which serves scripts that write no spaces. The window grows until it has one on
either side (or meets the end of the text), so tokens outside it are final.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import vocabulary_path
from tidewater.session import read_table, ship_package

# The pattern that splits text before merging, as published with the ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARACTERS = 4096
WINDOW_CHARACTERS = 32

# Only characters that every regex library sorts into the same classes.
_BREAK = re.compile(r"[!-~](?=[ \n])|[A-Za-zぁ-ゖァ-ヺ一-龥가-힣](?=[,.;:!?、。，！？；：])")


class ByteEncoder:
    """Encodes and decodes with the ranks of one vocabulary file."""

    def __init__(self, ranks_path: str, leaf: int = LEAF_CHARACTERS, window: int = WINDOW_CHARACTERS):
        import tiktoken

        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._leaf, self._window = leaf, window
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token

    def encode(self, text: str) -> array:
        """The text's ids."""
        if len(text) <= self._leaf:
            return array("I", self._encode(text))
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, seam: int, left: array, right: array) -> array:
        start, stop = self._window_start(text, seam), self._window_stop(text, seam)
        del left[len(left) - self._tokens_in(reversed(left), text[start:seam]):]
        left.extend(self._encode(text[start:stop]))
        left.extend(right[self._tokens_in(right, text[seam:stop]):])
        return left

    def _window_start(self, text: str, seam: int) -> int:
        size = self._window
        while size < seam:
            found = _BREAK.search(text, seam - size, seam)
            if found and found.end() < seam:
                return found.end()
            size *= 2
        return 0

    def _window_stop(self, text: str, seam: int) -> int:
        found = _BREAK.search(text, seam)
        return found.end() if found else len(text)

    def _tokens_in(self, ids: Iterator[int], part: str) -> int:
        """How many of the ids spell ``part``."""
        size, count = len(part.encode("utf-8")), 0
        ids = iter(ids)
        while size > 0:
            size -= len(self._bytes[next(ids)])
            count += 1
        return count

    def decode(self, ids: array) -> bytes:
        """The bytes of the ids, concatenated up a tree of halves."""
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def byte_encoder(ranks_path: str) -> ByteEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return ByteEncoder(ranks_path)


def encode_documents(documents: DataFrame, ranks_path: str, digests_only: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` (the
    bytes that the ids spell) of each document's whole text; a null text is an
    empty one. With ``digests_only``, ``n_tokens`` and the SHA-256 of both
    instead, so that the bytes need not leave the task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in batches:
            names, sizes, ids_out, decoded_out = batch.column(0), [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                raw, decoded = np.asarray(ids, dtype="<u4").tobytes(), encoder.decode(ids)
                sizes.append(len(ids))
                ids_out.append(hashlib.sha256(raw).hexdigest() if digests_only else raw)
                decoded_out.append(hashlib.sha256(decoded).hexdigest() if digests_only else decoded)
            if digests_only:
                yield pa.record_batch([names, pa.array(sizes, pa.int64()), pa.array(ids_out, pa.string()),
                                       pa.array(decoded_out, pa.string())],
                                      ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                yield pa.record_batch([names, pa.array(ids_out, pa.binary()), pa.array(decoded_out, pa.binary())],
                                      ["doc_id", "ids", "decoded"])

    columns = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests_only
               else "doc_id long, ids binary, decoded binary")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, columns)


def byte_token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode all documents, decode them again and describe both results."""
    ship_package(spark)
    return encode_documents(read_table(spark, tables_dir, "documents"),
                            ranks_path or vocabulary_path("byte_bpe_multi_50k.tiktoken"), digests_only=True)
