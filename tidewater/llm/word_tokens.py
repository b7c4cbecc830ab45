"""Whole-text encoding with a lower-casing word BPE vocabulary.

White space separates words and is dropped before merging, so a text's ids are
its words' ids one after the other. Texts are split and their words made
distinct a batch at a time; each distinct word is encoded once and remembered
until the task ends.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces of words that a worker remembers during a task, some 200 bytes each.
PIECES_REMEMBERED = 250_000
LONGEST_REMEMBERED = 48
TEXT_BYTES_AT_ONCE = 4 << 20

# ASCII and Latin letters with accents: composed already, lower-cased one by
# one, and split alike by every regex library. Other words go through the
# tokenizer's own normalizer and splitter.
_PLAIN = re.compile("[!-~¿-ɏ]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def visible_bytes() -> dict[int, int]:
    """Byte-level vocabularies spell a byte without a printable Latin-1
    character as the next free character from 256 on, in byte order."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


def slices_by_bytes(texts: pa.Array, limit: int = TEXT_BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """Cut a text column into runs of at most ``limit`` bytes (one text at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = done = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield texts.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


class WordEncoder:
    """Encodes text columns; null and empty texts have no ids."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(tokenizer_path)
        # special tokens' strings inside a text are ordinary text
        self._whole.encode_special_tokens = True
        self._model = self._whole.model
        self._visible = visible_bytes()
        self._known: dict[str, bytes] = {"": b""}

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else piece.encode("utf-8").decode("latin-1").translate(self._visible)
        ids = array("I", [token.id for token in self._model.tokenize(shown)]).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            self._known[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of one word as unsigned 32-bit integers."""
        if not _PLAIN.fullmatch(word):
            return array("I", self._whole.encode(word, add_special_tokens=False).ids).tobytes()
        known = self._known.get
        return b"".join([known(piece) or self._piece(piece) for piece in _PIECES.findall(word.lower())])

    def forget(self) -> None:
        """Give back the memory of words and batches: workers outlive their tasks."""
        self._known = {"": b""}
        pa.default_memory_pool().release_unused()

    def _vocabulary(self, words: list[str]) -> list[bytes]:
        if len(self._known) > PIECES_REMEMBERED:
            self._known = {"": b""}
        packed = list(map(self._known.get, words))
        return [self._word(words[at]) if ids is None else ids for at, ids in enumerate(packed)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids start
        (with the total as the last entry)."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        first = words.offsets.to_numpy()
        distinct = words.flatten().dictionary_encode()
        if isinstance(distinct, pa.ChunkedArray):
            distinct = distinct.combine_chunks()
        packed = self._vocabulary(distinct.dictionary.to_pylist())
        vocabulary = np.frombuffer(b"".join(packed), dtype="<u4")
        size = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        at = np.cumsum(size) - size
        used = distinct.indices.to_numpy()
        sizes = size[used]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = vocabulary[np.repeat(at[used] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[first - first[0]]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return WordEncoder(tokenizer_path)


def encoded_documents(texts: pa.Array, tokenizer_path: str, end_id: int) -> Iterator[np.ndarray]:
    """Each text's ids followed by ``end_id``, in order."""
    encoder = word_encoder(tokenizer_path)
    for part in slices_by_bytes(texts):
        ids, starts = encoder.encode(part)
        for start, stop in zip(starts[:-1], starts[1:]):
            yield np.append(ids[start:stop], np.uint32(end_id)).astype("<u4", copy=False)
