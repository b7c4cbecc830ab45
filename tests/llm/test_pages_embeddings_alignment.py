"""Page text, whitening and token alignment against plain Python, on small made-up rows."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.page_text import Page, extract_text, match_trees, read_shape
from tidewater.llm.token_alignment import align_documents, common_slices, overlapping, with_link_counts
from tidewater.llm.whitening import bidiagonalise, whiten, whole_vectors

PAGES = "page_id long, url string, html string, text string"


def texts(spark, rows):
    found = extract_text(spark.createDataFrame([(*row, "clash") for row in rows], PAGES)).collect()
    return {r.page_id: r.text for r in found}


def test_template_text_goes_and_articles_stay(spark):
    # invented pages whose notice has no mark of its own and moves on one of them
    notice, story = "<div>Shop closes on Mondays</div>", "<h1>Story {0}</h1><p>It rained {0} times.<p>Then it<br>stopped &amp; dried in {0} days"
    rows = [(i, f"http://a.example/{i}", f"<title>{i}</title>{'<section>x%d</section>' % i if i == 3 else ''}{notice}<div>{story.format(i)}</div>")
            for i in range(8)]
    found = texts(spark, rows + [(99, "http://b.example/", rows[0][2])])
    assert found[1] == "Story 1\nIt rained 1 times.\nThen it stopped & dried in 1 days"
    assert found[3].startswith("x3\nStory 3") and "Mondays" not in "".join(found[i] for i in range(8))
    assert found[99].startswith("Shop closes")  # a single page shows no template


def test_an_article_shown_many_times_is_no_template(spark):
    html = "<title>Same</title><nav>{}</nav><article><h1>Same</h1><p>Whole text</article>"
    rows = [(i, "http://a.example/x", html.format(i)) for i in range(40)]
    assert set(texts(spark, rows).values()) == {"Same\nWhole text"}


def test_marked_parts_and_odd_pages(spark):
    html = ("<header>Site</header><div class='ad'>Buy<article><header><h1>T</h1></header><p><b>one<p>two &copy;\n three"
            "<ul><li>a<li>b</ul><aside>side</aside><div class='post-comments'><p>me too</div><form>mail</form>"
            "<script>var t='</p>'</script><p class='has-sidebar'>end</article><footer>f</footer>")
    rows = [(1, "http://a.example", html), (2, None, None), (3, "no url", ""), (4, "http://[bad", "plain &lt;text&gt;"),
            (5, "http://a.example", "<div><a>Home</a> <a>News</a></div><p>Body <a>link</a>"), (5, "http://a.example", "<p>again")]
    found = texts(spark, rows)
    assert found[1] == "T\none\ntwo © three\na\nb\nend"
    assert found[2] == "" and found[3] == "" and found[4] == "plain <text>" and found[5] in ("Body link", "again")
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0
    long = "<p>" + "word " * 300_000 + "<div>" * 5000 + "deep" + "<h2>a</h2><p>b</p>" * 2000
    assert Page(long).blocks[1][1] == "deep" and len(Page(long).blocks) == 4002 and len(Page(long).nodes) < 100


def test_tree_matching_keeps_order_and_counts_most():
    tags = lambda html: read_shape(Page(html).shape())
    left, right = tags("<nav>m</nav><div><p>a</div><footer>f"), tags("<section>x</section><nav>m</nav><div><p>a</div><footer>f")
    found = match_trees(left, right)
    assert [right[0][found[n]] for n in sorted(found)] == [left[0][n] for n in sorted(found)] == ["", "nav", "div", "p", "footer"]


@pytest.mark.parametrize("values", [[9, 7, 5, 3, 2, 1, 1, 1], [5, 5, 5, 5, 1, 1, 1, 1], [4, 4, 0, 0, 0, 0, 0, 0]])
def test_bidiagonalisation_finds_singular_values(values):
    rng = np.random.default_rng(3)
    q, r = np.linalg.qr(rng.normal(size=(50, 8)))[0], np.linalg.qr(rng.normal(size=(8, 8)))[0]
    x = q * values @ r.T
    found, vectors = bidiagonalise(lambda w: np.vstack([x.T @ (x @ w.T), (x @ w.T).T @ (x @ w.T)]), 8, 4)
    real = [v for v in values if v][:4]
    assert np.allclose(found[:len(real)], real) and np.allclose(np.linalg.norm(x @ vectors[:len(real)].T, axis=0), real)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.normal(size=6) * [6, 5, 4, 3, 2, 1]]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [1.0, None]), (303, [math.nan] * 6), (300, rows[5][1]), (304, [1.0, 2.0])]
    result = whiten(whole_vectors(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, n int"))).collect()
    x = {(i, k): np.floor(256 * np.array((v + [0.0] * 6)[:6])).astype(int)
         for k, (i, v) in enumerate(rows) if i not in (301, 302, 303)}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(result) == 4 * len(x) and {r.n for r in result} == {n}
    for component in range(1, 5):
        own = sorted((r for r in result if r.component == component), key=lambda r: (r.vec_id, r.deviation))
        expected = sorted(((i, int(((n * v - sums) ** 2).sum()), (v - sums / n) @ vectors[:, -component] / values[-component] ** 0.5)
                           for (i, _), v in x.items()), key=lambda e: e[:2])
        assert [(r.vec_id, r.deviation) for r in own] == [e[:2] for e in expected]
        sign = np.sign(own[0].whitened * expected[0][2])
        assert np.allclose([sign * r.whitened for r in own], [e[2] for e in expected], atol=1e-9)
        assert own[0].explained == pytest.approx(values[-component] / values.sum()) and own[0].identity_error < 1e-9


def test_vectors_without_deviation_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(whole_vectors(spark.createDataFrame([], schema))).count() == 0
    assert whiten(whole_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))).count() == 0
    assert {r.component for r in whiten(whole_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema))).collect()} == {1}


def test_slices_and_overlaps_equal_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(50):
        ends_a, ends_b = (np.append(np.flatnonzero(rng.random(30) < 0.5) + 1, 40) for _ in "ab")
        stop_a, stop_b = common_slices(ends_a, ends_b)
        assert ends_a[stop_a - 1].tolist() == ends_b[stop_b - 1].tolist() == sorted(set(ends_a) & set(ends_b))
        spans = [[*zip([0, *ends[:-1]], ends)] for ends in (ends_a, ends_b)]
        pairs = {(i, j) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if a[0] < b[1] and b[0] < a[1]}
        found = list(zip(*(part.tolist() for part in overlapping(ends_a, ends_b))))
        assert set(found) == pairs and len(found) == len(pairs)


def test_alignment_equals_plain_python(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    tokenizer, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    # made-up texts, some with marks, rare scripts and the strings of special tokens
    rows = ["the cat sat on the mat", "the cat's mat", None, "", "  two  spaces \n\n and <|endoftext|> </s>", "Größe ½ x²ⅷ",
            "日本語、テスト 🎉🎉", "ꟊ new letters Ʞ", "\x00\x1f  odd", "▁ mark", "the cat sat on the mat", "word, " * 40_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, block string")
    result = {r.doc_id: r for r in with_link_counts(align_documents(df, *paths)).collect()}

    shown = {chr(b): b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    hidden = [b for b in range(256) if chr(b) not in shown]
    shown |= {chr(256 + i): b for i, b in enumerate(hidden)}
    links, counts = {}, Counter()
    for i, text in enumerate(rows):
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled = [bytes(shown[c] for c in tokenizer.id_to_token(t)) for t in a], [
            bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
            for p in map(pieces.id_to_piece, b)]
        if not text or not b"".join(spelled[0]) == b"".join(spelled[1]) == f" {text}".encode():
            assert (result[i].n_a, result[i].n_b, result[i].n_links, result[i].groups_sha256) == (0, 0, 0, "")
            continue
        at = [[owner for owner, part in enumerate(parts) for _ in part] for parts in spelled]
        links[i] = [(a[x], b[y]) for x, y in sorted(set(zip(*at)))]
        counts.update(set(links[i]))
        cuts = [k for k in range(1, len(at[0]) + 1) if k == len(at[0]) or at[0][k] != at[0][k - 1] and at[1][k] != at[1][k - 1]]
        groups = ";".join("|".join(",".join(str(ids[o]) for o in dict.fromkeys(own[s:e])) for ids, own in zip((a, b), at))
                          for s, e in zip([0, *cuts], cuts))
        assert result[i].groups == groups and result[i].groups_sha256 == hashlib.sha256(groups.encode()).hexdigest()
        assert (result[i].n_a, result[i].n_b, result[i].n_groups) == (len(a), len(b), len(cuts))
    for i, own in links.items():
        best = sum(counts[l] == max(n for other, n in counts.items() if other[0] == l[0]) for l in own[:300])
        assert result[i].count_sum == sum(map(counts.get, own)) and (len(own) > 300 or result[i].n_best == best)
    assert len(links) >= 7 and with_link_counts(align_documents(df.limit(0), *paths)).count() == 0
