"""Operators on documents against plain Python, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm.byte_tokens import ByteEncoder, encode_documents
from tidewater.llm.exact_dedup import build_filter, copy_groups, merge_filters
from tidewater.llm.language_id import LanguageFilters, language_of, learn_languages, ngrams
from tidewater.llm.license_rules import signature_rules
from tidewater.llm.license_scan import resolve, scan_documents, scanner
from tidewater.llm.packing import best_fit_decreasing, lower_bound, pack_documents, pack_pieces
from tidewater.llm.simhash import anchors, fingerprint, fingerprint_links, near_copy_groups
from tidewater.llm.storage import vocabulary_path
from tidewater.llm.token_files import decode_segments, encode_segment, read_token_files, write_token_files
from tidewater.session import shared_folder

WORDS = "the quick brown fox jumps over a lazy dog while été naïve ΟΔΟΣ 日本語 12,5 don't I'LL <|endoftext|> x²".split()

# All texts are made up for the tests.
TEXTS = [None, "", " \t\n", "a", "A", "one two", "One  two\n", "word " * 6000, "x" * 5000, "a\x1cb\x0bc", "É é",
         "MIT License, or the Apache\n License", "CC-BY 4.0 cc by", "12 34 !?", "GNU General Public License version 3"]


def some_texts(seed=5, count=60):
    rng = random.Random(seed)
    return TEXTS + [" ".join(rng.choices(WORDS, k=rng.randint(1, 300))) for _ in range(count)] + TEXTS[:7]


@pytest.fixture(scope="module")
def documents(spark):
    """Unsorted ids, repeated texts and columns named like those of the results."""
    rows = [(1000 - 7 * i, text, "x", 1, 2, True) for i, text in enumerate(some_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, piece int, node long, kept boolean").repartition(5)


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def texts_of(documents):
    return {row.doc_id: row.text or "" for row in documents.select("doc_id", "text").collect()}


def library_ids(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [1], dtype="<u4") for i, t in texts.items()}


def test_token_files_hold_the_librarys_ids_in_order(spark, documents):
    folder = shared_folder(spark, "token-files-test")
    write_token_files(documents, folder, vocabulary_path("word_bpe_49k.json"))
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: (r.file_number, r.position))
    expected = library_ids(texts_of(documents))
    assert [r.doc_id for r in rows] == sorted(expected)
    assert all(bytes(r.ids) == expected[r.doc_id].tobytes() for r in rows)


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 3000])
def test_segments_keep_any_ids(size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 200, size).astype(np.uint32)
    ids[::97] = 2**32 - 1
    segment = encode_segment([None, 4], [ids, np.array([7], dtype=np.uint32)]) + b"\n"
    for names, sizes, decoded in decode_segments(segment * 2):
        assert names.tolist() == [-2**63, 4] and sizes.tolist() == [size, 1]
        assert decoded.tolist() == [*ids.tolist(), 7]


def test_packing_places_every_token_once(documents):
    expected = library_ids(texts_of(documents))
    sequences, lengths = defaultdict(list), defaultdict(int)
    for r in pack_documents(documents).collect():
        part = expected[r.doc_id][r.start:r.start + r.length]
        assert r.start == 4096 * r.piece and r.ids_crc32 == zlib.crc32(part)
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(ids) for i, ids in expected.items()}
    for pieces in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) == lower_bound(np.array([x for p in sequences.values() for _, x in p]), 4096)


def test_repacking_over_partitions_comes_close_to_the_bound(spark):
    rng = np.random.default_rng(3)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(rng.integers(1, 60, 900))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = pack_pieces(pieces, capacity=100, per_partition=60)
    assert packed.count() == 900
    bound = -(-sum(r[3] for r in rows) // 100)
    assert packed.select("sequence_id").distinct().count() <= 1.01 * bound + 1


def test_lower_bound_holds_for_best_fit():
    rng = np.random.default_rng(4)
    for _ in range(300):
        lengths = rng.integers(1, 101, rng.integers(1, 30))
        bins, _ = best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, weights=lengths).max() <= 100
        assert lower_bound(lengths, 100) <= bins.max() + 1
    assert lower_bound(np.array([51] * 7), 100) == 7
    assert lower_bound(np.array([34] * 6), 100) == 3


def test_tree_reduction_equals_encoding_at_once():
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    small, whole = ByteEncoder(path, leaf=8, window=4), ByteEncoder(path, leaf=10**9)
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'", "é", "1", "½", "\t", "!", "日", "👍", "the ", "\x1c", "ing"]
    for text in ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000)] + ["ab" * 5000]:
        ids = small.encode(text)
        assert ids == whole.encode(text)
        assert small.decode(ids) == text.encode()


def test_byte_tokens_of_whole_documents(documents):
    texts, encoder = texts_of(documents), ByteEncoder(vocabulary_path("byte_bpe_multi_50k.tiktoken"), leaf=10**9)
    for i, row in by_id(encode_documents(documents, vocabulary_path("byte_bpe_multi_50k.tiktoken"))).items():
        assert bytes(row.ids) == encoder.encode(texts[i]).tobytes() and bytes(row.decoded) == texts[i].encode()


@pytest.mark.parametrize("fingerprint_bits", [64, 3])
def test_exact_copies(documents, fingerprint_bits):
    """A filter too small for its documents must not change the result."""
    texts, groups = texts_of(documents), defaultdict(list)
    plain = {i: re.sub("[ \t-\r]", "", text) for i, text in texts.items()}
    for i, text in plain.items():
        groups[text].append(i)
    for i, row in by_id(copy_groups(documents, fingerprint_bits)).items():
        members = groups[plain[i]]
        keep = min(members, key=lambda m: (-len(texts[m]), m))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(members), i == keep)
        assert row.text_sha256 == hashlib.sha256(plain[i].encode()).hexdigest()


def reachable(prints, max_bits):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in prints}


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(8)
    parts = [rng.integers(0, 1 << 12, 300).astype(np.uint64) << np.uint64(52) | rng.integers(0, 3, 300).astype(np.uint64) for _ in range(4)]
    merged = merge_filters([build_filter(part, 6) for part in parts])
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.quotients().astype(np.uint64) << np.uint64(58) | merged.remainders).tolist() == values.tolist()
    assert merged.counts.tolist() == counts.tolist() and merged.remainders.max() < 1 << 58


def test_chinese_text_is_joined_in_small_windows():
    encoder = ByteEncoder(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    whole, seen = encoder._encode, []
    text = "今天天气很好，我们去公园散步。" * 20_000
    expected = whole(text)
    encoder._encode = lambda part: seen.append(len(part)) or whole(part)
    assert encoder.encode(text).tolist() == expected and sum(seen) < 1.1 * len(text)


def test_near_copies(documents):
    prints = {i: fingerprint(text.encode()) for i, text in texts_of(documents).items()}
    expected = reachable(prints, 3)
    for i, row in by_id(near_copy_groups(documents)).items():
        assert (row.fingerprint, row.component_id) == (f"{prints[i]:016x}", expected[i])


def test_links_of_dense_groups_are_complete(spark):
    """Many fingerprints around a few centres: anchors with far over 64 rows."""
    rng = random.Random(2)
    values = set()
    for centre in [rng.getrandbits(64) for _ in range(4)]:
        for _ in range(150):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    values = sorted(values)
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long")).collect()
    assert all((values[r.node] ^ values[r.root]).bit_count() <= 64 for r in links)
    expected = reachable(dict(enumerate(values)), 3)
    root = {i: i for i in range(len(values))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for link in links:
        x, y = sorted((find(link.node), find(link.root)))
        root[y] = x
    assert {i: find(i) for i in root} == expected


def test_values_one_bit_apart_share_an_anchor():
    rng = np.random.default_rng(6)
    values = rng.integers(0, 1 << 32, 50)
    rows, words = anchors(values, 1)
    own = {(r, w) for r, w in zip(rows.tolist(), words.tolist())}
    for bit in range(32):
        near, near_words = anchors(values ^ (1 << bit), 1)
        assert set(range(50)) == {r for r, w in zip(near.tolist(), near_words.tolist()) if (r, w) in own}


def test_languages_are_told_on_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["é", "eau", "ille", "ment"]}

    def text(language):
        return " ".join("".join(rng.choices(syllables[language], k=rng.randint(1, 4))) for _ in range(80))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)] + [(900, None, "aa"), (901, "ka", None)]
    filters = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert filters.languages == ["aa", "bb", "cc"]
    unseen = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(20)], "text string, lang string")
    assert unseen.where(language_of(unseen["text"], filters, spark)["lang_pred"] != unseen["lang"]).count() == 0
    false_positives = filters.false_positives()
    assert filters.predict(None, false_positives) == filters.predict("12 ?!", false_positives) == ("und", 0.0)
    assert filters.predict("k", false_positives)[0] in filters.languages


def test_more_than_eight_languages_share_the_slots():
    members = [ngrams("ab" * 9 + chr(97 + n) * 9) for n in range(11)]
    filters = LanguageFilters.build([str(n) for n in range(11)], members)
    assert filters.predict("k" * 30, filters.false_positives())[0] == "10"


def test_licences(documents):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    texts = texts_of(documents)
    for i, row in by_id(scan_documents(documents)).items():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[i])
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = sorted((at, label) for phrase, label in phrases.items() for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl-2"]),
    ("licensed under the GNU General Public License version 3", ["gpl-3"]),
    ("the Mozilla Public License, v. 2.0 and the ISC license", ["mpl-2", "isc"]),
    ("GNU Lesser General Public License version 2.1", ["lgpl-2"]),
    ("wir kommen mit dem Zug", []),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["mit", "apache"]),
    ("SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR BSD-3-Clause)", ["gpl-2", "bsd-3-clause"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
    ("CC-BY-SA 3.0, CC BY-ND and cc by-nc-sa", ["cc-by-sa", "cc-by-nd", "cc-by-nc-sa"]),
    ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", ["cc-by-nc-nd"]),
    ("licensed under a Creative Commons Attribution 4.0 International License", ["cc-by"]),
    ("BSD 3-Clause License", ["bsd-3-clause"]),
    ("the 2-clause BSD license", ["bsd-2-clause"]),
    ("GPLv3, LGPL 2.1 or AGPL-3.0", ["gpl-3", "lgpl-2", "agpl"]),
    ("License: MIT", ["mit"]),
    ("licensed under MIT or Apache 2.0.", ["mit", "apache"]),
    ("released under Apache-2.0 or MIT", ["apache", "mit"]),
    ("https://creativecommons.org/licenses/by/4.0/", ["cc-by"]),
    ("http://creativecommons.org/licenses/by-nc-sa/3.0/", ["cc-by-nc-sa"]),
    ("http://www.apache.org/licenses/LICENSE-2.0", ["apache"]),
    ("see https://www.gnu.org/licenses/gpl-3.0.html.", ["gpl-3"]),
    ("https://opensource.org/license/bsd-3-clause", ["bsd-3-clause"]),
    ("https://www.gnu.org/software/json.html and the php under vim", []),
    ("accounts by Nancy, see ISC and Apache 2.4 servers", []),
])
def test_signatures(text, labels):
    assert [rule.label for *_, rule in scanner().detect(text.lower())] == labels
    assert len(signature_rules()) > 200


def test_stricter_licences_are_not_reported_as_plain_ones(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0, parts CC BY 4.0", "Licensed under CC BY 4.0."]
    rows = by_id(scan_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i].strict_labels for i in range(3)] == ["cc-by-nc", "cc-by,cc-by-nc", "cc-by"]
    assert [rows[i].labels for i in range(3)] == ["cc-by,cc-by-nc", "cc-by,cc-by-nc", "cc-by"]
    assert {row.base_labels for row in rows.values()} == {"cc-by"}


def test_contained_and_overlapping_detections():
    assert resolve([(0, 10, 5), (2, 8, 1), (0, 10, 3)]) == [(0, 10, 3)]
    assert resolve([(0, 10, 5), (8, 20, 1)]) == [(8, 20, 1)]
    assert resolve([(0, 10, 1), (8, 20, 5), (20, 25, 7)]) == [(0, 10, 1), (20, 25, 7)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    words, ranks = vocabulary_path("word_bpe_49k.json"), vocabulary_path("byte_bpe_multi_50k.tiktoken")
    folder = shared_folder(spark, "no-token-files")
    write_token_files(empty, folder, words)
    filters = learn_languages(empty)
    assert os.environ["TOKENIZER_DIR"] in words
    for result in (read_token_files(spark, folder), pack_documents(empty), encode_documents(empty, ranks), copy_groups(empty),
                   near_copy_groups(empty), scan_documents(empty), empty.select(language_of(empty["text"], filters, spark))):
        assert result.count() == 0
