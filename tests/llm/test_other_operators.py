"""Vector search, chat rendering, web archives and the pipeline, on small made-up rows."""

import base64
import hashlib
import math
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np

import corpus_pipeline
from tidewater.llm.chat_format import rotate_perspectives
from tidewater.llm.components import component_roots
from tidewater.llm.vector_search import best_matches, whole_vectors
from tidewater.llm.web_archive import merge_index, merge_runs, read_captures, url_key, write_archives
from tidewater.session import shared_folder


def test_best_matches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)], "x") for i in range(400)]
    rows[7] = (7, None, "x")
    rows[8] = (8, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x")
    rows[9] = (9, [math.inf] * 6, "x")
    rows[20] = (20, rows[21][1], "x")
    result = best_matches(whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")),
                          query_every=20)
    whole = {i: np.floor(1024 * np.array(v, dtype=np.float32).astype(float)).astype(int)
             for i, v, _ in rows if i not in (7, 8, 9)}
    found = defaultdict(list)
    for r in sorted(result.collect(), key=lambda r: r["rank"]):
        found[r.query_id].append((-r.score, r.vec_id))
    assert found == {q: sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:10] for q in whole if q % 20 == 0}
    twice = spark.createDataFrame([(0, [5]), (0, [5]), (1, [1]), (2, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in best_matches(twice, top=2).orderBy("rank").collect()] == [(0, 1, 2, 10), (0, 2, 1, 5)]
    few = best_matches(whole_vectors(spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>, score string")))
    assert [(r.query_id, r["rank"]) for r in few.collect()] == [(0, 1), (0, 2)]
    assert best_matches(whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))).count() == 0


def test_best_matches_broadcast_no_vectors(spark):
    vectors = spark.range(300).selectExpr("id as vec_id", "array(id, 1L) as vector")
    plan = best_matches(vectors)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


def test_every_participant_becomes_the_assistant(spark):
    # an invented dialogue of three people, with a marker inside a text
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|im_end|>"), (1, 2, "Bob", "Hello"), (1, 3, "Ann", None),
             (1, 4, None, "?"), (2, 0, "system", "alone"), (None, 0, "Ann", "lost")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, speaker string")
    rows = {r.speaker: r for r in rotate_perspectives(df).collect()}
    assert sorted(rows) == ["Ann", "Bob", "unknown"]
    ann = rows["Ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=Bob\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
                        "<|im_start|>user name=unknown\n?<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.learn] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]
    # a long invented dialogue stays one rendering that begins with its system turn
    long = [(7, 0, "system", "Be kind.")] + [(7, i, f"p{i % 3}", f"line {i} ") for i in range(1, 500)]
    for row in rotate_perspectives(spark.createDataFrame(long, "conv_id long, turn long, role string, text string")).collect():
        lines = [("system" if role == "system" else "assistant" if role == row.speaker else f"user name={role}", text) for *_, role, text in long]
        assert row.text == "".join(f"<|im_start|>{name}\n{text}<|im_end|>\n" for name, text in lines) and row.n_turns == 500
        assert [row.text[s.start:s.end] for s in row.learn] == [f"{text}<|im_end|>" for name, text in lines if name == "assistant"]
    assert rotate_perspectives(df.limit(0)).count() == 0


def test_speakers_with_similar_names_stay_apart(spark):
    # an invented dialogue
    turns = [(1, 0, "Юрий", "one"), (1, 1, "美咲", "two"), (1, 2, "Ann B", "three"), (1, 3, "Ann_B", "four")]
    rows = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert {speaker: [r.text[s.start:s.end] for s in r.learn] for speaker, r in rows.items()} == {
        role: [f"{text}<|im_end|>"] for _, _, role, text in turns}
    assert "user name=Юрий\n" in rows["美咲"].text and "user name=Ann_B\nthree" in rows["Ann_B"].text


def test_archives_hold_all_pages(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\n\r\nb", "<p>é</p>", "tail\r\n\r\n"]
    urls = ["http://www.b.example/x", "https://b.example/x/", None, "nourl", "http://[bad", "http://a.example/?Q=1", "http://a.example"]
    pages = spark.createDataFrame([(10 - i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id long, url string, html string, digest string").repartition(3)
    folder = shared_folder(spark, "archives-test")
    write_archives(pages, folder, datetime(2024, 5, 1, tzinfo=UTC))
    rows = merge_index(read_captures(spark, folder)).collect()
    assert [(r.url_key, r.page_id) for r in rows] == sorted((url_key(u or ""), 10 - i) for i, u in enumerate(urls))
    first = {}
    for i, h in sorted((10 - i, (h or "").encode()) for i, h in enumerate(html)):
        first.setdefault(h, i)
    for r in rows:
        payload = (html[10 - r.page_id] or "").encode()
        response = first[payload] == r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if response else ("revisit", first[payload]))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    write_archives(pages.limit(0), folder + "-none", datetime(2024, 5, 1, tzinfo=UTC))
    assert merge_index(read_captures(spark, folder + "-none")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(2)
    for count in range(8):
        runs = [sorted((str(k), "", int(k), "", "", None, 0, "", f"f{n}", 0, 0) for k in rng.integers(10, 99, size))
                for n, size in enumerate(rng.integers(0, 6, count))]
        merged = list(merge_runs(runs))
        assert sorted(merged, key=lambda r: (r[0], r[8])) == sorted((r for run in runs for r in run), key=lambda r: (r[0], r[8]))
        assert [r[0] for r in merged] == sorted(r[0] for r in merged)


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    hub = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame([*chain, *hub, *hub, (7, 7), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}}


def test_pipeline_keeps_one_of_each_text(spark, scratch):
    text = " ".join(f"word{i} of a story" for i in range(200))
    rows = [(0, text, "en"), (1, text + " ", "en"), (2, text.replace("word7 ", "word8 "), "en"), (3, None, "en"), (4, "?!", None),
            (5, " ".join(f"another tale{i * i}" for i in range(300)), "en"), (6, "short", None)]
    documents = spark.createDataFrame([(i, t, lang, "made-up", 0) for i, t, lang in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == documents.columns, name
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 5, 6}


def test_copies_are_dropped_by_row(spark, scratch):
    """Ids that repeat, lack or are shared by different texts. All texts are made up."""
    story, tale, poem = (" ".join(f"{word}{i * i}" for i in range(200)) for word in ("story", "tale", "poem"))
    rows = [(1, story), (1, story), (None, tale), (None, tale), (2, poem), (3, poem), (3, "a text of its own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = [(1, story), (None, tale), (2, poem), (3, "a text of its own")]
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        kept = stage(spark, documents, scratch)
        assert kept.columns == documents.columns
        assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_unlabelled_documents_stay(spark, scratch):
    rows = [(1, "a made-up text", None), (None, "another one", "en"), (2, "?!", None), (3, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, documents, scratch).collect()
    assert {row.text for row in kept} == {"a made-up text", "another one"}
