"""Find licence mentions in documents with ordered signature rules.

One pass over a text finds which keywords it holds; only rules whose keywords
are all there run. Of overlapping detections, one that lies within another is
dropped (the earlier rule stays if both cover the same text), and of two that
merely overlap the earlier rule's stays.

Beside the rules, a few base phrases are counted by plain word sequence, so
that a phrase is found whatever stands between its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.license_rules import Rule, signature_rules
from tidewater.session import read_table, ship_package

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_CONFIDENCE = 0.5
# Words that make another licence of the phrase before them; the rules know those.
CONDITIONS = {"cc-by": (b"nc ", b"nd ", b"sa ")}

# ASCII digits, letters and everything beyond ASCII make words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

DETECTIONS = "array<struct<label:string,form:string,start:int,end:int>>"
COLUMNS = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
           f"labels string, score double, strict_labels string, detections {DETECTIONS}")


def base_mentions(text: bytes) -> tuple[int, dict[int, str], set[str]]:
    """Number of words, the label of the base phrase at each word where one
    starts, and the labels of those that no further condition follows."""
    words = text.translate(_WORD_BYTES).split()
    found: dict[int, str] = {}
    plain: set[str] = set()
    if b"icense" in text or b"ICENSE" in text.upper() or b"CC" in text.upper():
        line = b" " + b" ".join(words) + b" "
        for phrase, label in BASE_PHRASES.items():
            wanted = f" {phrase} ".encode()
            word = done = 0
            at = line.find(wanted)
            while at >= 0:
                word, done = word + line.count(b" ", done, at), at
                found[word] = label
                if not line.startswith(CONDITIONS.get(label, ()), at + len(wanted)):
                    plain.add(label)
                at = line.find(wanted, at + 1)
    return len(words), found, plain


class SignatureScanner:
    def __init__(self, rules: list[Rule]):
        import ahocorasick

        self._rules = rules
        self._keywords = ahocorasick.Automaton()
        for keyword in {k for rule in rules for k in rule.keywords}:
            self._keywords.add_word(keyword, keyword)
        self._keywords.make_automaton()

    def detect(self, text: str) -> list[tuple[int, int, Rule]]:
        """Detections that stay, by place. ``text`` is lower-cased within ASCII."""
        present = {keyword for _, keyword in self._keywords.iter(text)}
        if not present:
            return []
        found = [(*match.span(1), priority) for priority, rule in enumerate(self._rules)
                 if present.issuperset(rule.keywords) for match in rule.pattern.finditer(text)]
        return [(start, end, self._rules[priority]) for start, end, priority in resolve(found)]


def resolve(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Drop detections ``(start, end, priority)`` within others, then the later
    rule's of those that overlap. A smaller priority number wins."""
    widest = []
    reach = -1
    for start, end, priority in sorted(found, key=lambda d: (d[0], -d[1], d[2])):
        if end > reach:
            widest.append((start, end, priority))
            reach = end
    kept: list[tuple[int, int, int]] = []
    for detection in widest:
        while kept and kept[-1][1] > detection[0] and kept[-1][2] > detection[2]:
            kept.pop()
        if not kept or kept[-1][1] <= detection[0]:
            kept.append(detection)
    return kept


@lru_cache(maxsize=1)
def scanner() -> SignatureScanner:
    """The worker's scanner, kept between tasks."""
    return SignatureScanner(signature_rules())


def scan_documents(documents: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (where the first and last of them start,
    else null), ``base_labels``, ``labels`` (those of the rules too), ``score``
    (the surest detection's confidence), ``strict_labels`` (``labels`` without a
    ``cc-by`` that is only part of a stricter licence's name) and the
    ``detections`` with their places in the text. A null text is an empty one. Other columns are ignored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = scanner()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                n_words, base, plain = base_mentions(raw)
                detections = rules.detect(raw.lower().decode("utf-8"))
                labels, ruled = set(base.values()), {rule.label for *_, rule in detections}
                score = max([BASE_CONFIDENCE * bool(base), *(rule.confidence for *_, rule in detections)])
                rows.append((
                    n_words, len(base), min(base, default=None), max(base, default=None), ",".join(sorted(labels)),
                    ",".join(sorted(labels | ruled)), score, ",".join(sorted(plain | ruled)),
                    [{"label": rule.label, "form": rule.form, "start": start, "end": end}
                     for start, end, rule in detections]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string(), pa.list_(pa.struct(
                [("label", pa.string()), ("form", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                 "strict_labels", "detections"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, COLUMNS)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for licence mentions."""
    ship_package(spark)
    return scan_documents(read_table(spark, tables_dir, "documents"))
