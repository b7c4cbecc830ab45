"""Language identification with bit-sliced Bloom filters of n-grams.

Every language has a Bloom filter of the n-grams that are common in it. The
filters lie side by side, one bit of each slot per language, so the AND of an
n-gram's slots is the set of all languages that contain it. A text's n-grams
are counted per language. Some of the counts are false positives; the share of
set bits says how many, and the counts are corrected by it before they decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, ship_package

UNDETERMINED = "und"
NGRAM_BYTES = 5
SLOT_BITS = 20
# Odd multipliers whose products' high bits choose the slots.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# The filters are learned from about this many documents of each language ...
DOCUMENTS_PER_LANGUAGE = 2000
# ... and hold the n-grams that occur in this share of them.
LEAST_SHARE = 0.02

# ASCII other than lower-case letters separates words.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def ngrams(text: str) -> np.ndarray:
    """The n-grams of bytes of the lower-cased text as numbers, repeats
    included, without those that span more than one gap between words."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8").translate(_LETTERS) + b" ", dtype=np.uint8)
    raw = raw[np.concatenate([[True], (raw[1:] != 32) | (raw[:-1] != 32)])]
    count = len(raw) - NGRAM_BYTES + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    grams = np.zeros(count, dtype=np.uint64)
    for at in range(NGRAM_BYTES):
        grams |= raw[at:at + count].astype(np.uint64) << np.uint64(8 * at)
    return grams


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [grams * np.uint64(m) >> np.uint64(64 - SLOT_BITS) for m in MULTIPLIERS]


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    #: one row per slot, one bit per language
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray]) -> LanguageFilters:
        """``members``: the n-grams of each language."""
        slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 8)), dtype=np.uint8)
        for number, grams in enumerate(members):
            for slot in _slots(grams):
                slots[slot, number // 8] |= np.uint8(1 << number % 8)
        return cls(languages, slots)

    def false_positives(self) -> np.ndarray:
        """The chance of each language to seem to contain an n-gram it lacks."""
        bits = np.unpackbits(self.slots, axis=1, count=len(self.languages), bitorder="little")
        return bits.mean(axis=0) ** len(MULTIPLIERS)

    def counts(self, text: str) -> tuple[int, np.ndarray]:
        """N-grams of the text, and how many of them each language contains."""
        grams = ngrams(text)
        first, *others = _slots(grams)
        found = self.slots[first]
        for slot in others:
            found = found & self.slots[slot]
        values = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        per_byte = [np.bincount(column, minlength=256) @ values for column in found.T]
        return len(grams), np.concatenate(per_byte)[:len(self.languages)]

    def predict(self, text: str | None, false_positives: np.ndarray) -> tuple[str | None, float]:
        """The likeliest language (the first by name of equals) and the share of
        n-grams that it contains. Without any language to choose from it is None."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if not self.languages:
            return None, 0.0
        total, counts = self.counts(text)
        if not total:
            return self.languages[0], 0.0
        corrected = (counts - total * false_positives) / (1 - false_positives)
        best = int(np.argmax(corrected))
        return self.languages[best], float(np.clip(corrected[best] / total, 0, 1))


def learn_languages(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageFilters:
    """Learn from ``doc_id, text, lang``, without rows that lack a text or a
    language. The documents are drawn by a hash of ``doc_id``, so the same ones
    serve however the table is split. What reaches the driver is bounded by the
    sample: n-grams that a share of it contains."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    totals = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilters([], np.zeros((1 << SLOT_BITS, 0), dtype=np.uint8))
    numbers = {language: number for number, language in enumerate(languages)}
    rates = F.create_map(*[F.lit(x) for language in languages
                           for x in (language, documents_per_language / totals[language])])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rates[F.col("lang")] * (1 << 30)

    def contained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list[np.ndarray]] = {}
        sizes: dict[int, int] = {}
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                number = numbers[language]
                seen.setdefault(number, []).append(np.unique(ngrams(text.as_py())))
                sizes[number] = sizes.get(number, 0) + 1
        for number, parts in seen.items():
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            # gram 0 stands for the documents themselves
            grams, counts = np.append(grams, np.uint64(0)), np.append(counts, sizes[number])
            yield pa.record_batch([pa.array(np.full(len(grams), number)), pa.array(grams.astype(np.int64)),
                                   pa.array(counts.astype(np.int64))], ["language", "gram", "documents"])

    counted = (labelled.where(drawn).select("text", "lang")
               .mapInArrow(contained, "language long, gram long, documents long")
               .groupBy("language", "gram").agg(F.sum("documents").alias("documents")))
    sampled = counted.where("gram = 0").select("language", F.col("documents").alias("sampled"))
    common = (counted.join(F.broadcast(sampled), "language")  # one row per language
              .where((F.col("gram") != 0) & (F.col("documents") >= LEAST_SHARE * F.col("sampled")))
              .select("language", "gram").toPandas())
    members = [common.gram[common.language == number].to_numpy(dtype=np.int64).astype(np.uint64)
               for number in range(len(languages))]
    return LanguageFilters.build(languages, members)


def language_of(text: Column, filters: LanguageFilters, spark: SparkSession) -> Column:
    """``struct<lang_pred: string, score: double>`` of a text column. Null texts
    and texts without a letter are ``und`` with score 0. Other texts have a null
    language and score 0 if no language was learned."""
    shared = spark.sparkContext.broadcast((filters, filters.false_positives()))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, false_positives = shared.value
        return pd.DataFrame([known.predict(text, false_positives) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of their id; nothing is learned from them."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents: ``doc_id, held_out, lang_pred, score``."""
    ship_package(spark)
    documents = read_table(spark, tables_dir, "documents")
    filters = learn_languages(documents.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"),
                            language_of(F.col("text"), filters, spark).alias("language")).select(
        "doc_id", "held_out", "language.lang_pred", "language.score")
