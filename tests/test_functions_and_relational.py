"""Column functions and relational operators on small hand-built rows."""

from datetime import date

from pyspark.sql import functions as F

from tidewater.functions import columns as c
from tidewater.functions.parsing import parse_amount, parse_date
from tidewater.functions.text import split_lines
from tidewater.operators import relational as rel


def test_surrogate_key_and_safe_math(spark):
    df = spark.createDataFrame([("a", None, "c")], "c1 string, c2 string, c3 string")
    assert df.select(c.surrogate_key(["c1", "c2", "c3"])).first()[0] == "4f32a73dc87b7bbb7a654d8898d58c7e"
    n = spark.createDataFrame([(None, None, 2), (None, None, None)], "a int, b int, d int")
    assert [r[0] for r in n.select(c.safe_subtract(["a", "b", "d"])).collect()] == [-2, 0]
    d = spark.createDataFrame([(6, 0), (10, 5)], "n int, d int")
    assert [r[0] for r in d.select(c.safe_divide("n", "d")).collect()] == [None, 2.0]


def test_width_bucket_and_haversine(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,)], "amount double")
    assert [r[0] for r in df.select(c.width_bucket("amount", 200000, 600000, 4)).collect()] == [0, 3, 5]
    p = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    assert round(p.select(c.haversine("a", "b", "c", "d", unit="km")).first()[0]) == 430


def test_url_parts(spark):
    urls = [("https://www.example.com/a/b/?x=1&utm_source=mail&id=3",),
            ("example.com:8080/path?utm_source=",),
            ("android-app://com.example.app/deep/link",),
            ("http://host.org",), (None,)]
    df = spark.createDataFrame(urls, "url string")
    got = [tuple(r) for r in df.select(c.url_host("url"), c.url_path("url"),
                                       c.url_parameter("url", "utm_source")).collect()]
    assert got == [("www.example.com", "a/b/", "mail"), ("example.com:8080", "path", None),
                   ("com.example.app", "/com.example.app/deep/link", None),
                   ("host.org", "", None), (None, None, None)]


def test_parsers(spark):
    df = spark.createDataFrame([("2022-02-28",), ("2022-02-30",), ("2022/9/5",), ("09/05/2022",),
                                ("2022-09-05 23:59:59",), ("2022-09-05 24:00:00",), ("tomorrow",), (None,)],
                               "t string")
    shapes = ["iso", "slash_ymd", "us", "iso_time"]
    got = [r[0] for r in df.select(parse_date(F.col("t"), shapes)).collect()]
    assert got == [date(2022, 2, 28), None, date(2022, 9, 5), date(2022, 9, 5), date(2022, 9, 5),
                   None, None, None]
    amounts = spark.createDataFrame([(" $1,234.50 USD",), ("1234",), ("-3",), ("1,23",), ("n/a",)], "p string")
    got = [None if r[0] is None else str(r[0]) for r in amounts.select(parse_amount(F.col("p"))).collect()]
    assert got == ["1234.50", "1234.00", None, None, None]


def test_split_lines(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n",), ("",), ("x\n\ny",), ("solo",)], "t string")
    assert [r[0] for r in df.select(split_lines(F.col("t"))).collect()] == \
        [["a", "b", "c"], [], ["x", "", "y"], ["solo"]]


def test_union_relations_first_type_wins(spark):
    a = spark.createDataFrame([(1, "drew", "5")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "blue", 7)], "id int, favorite_color string, favorite_number int")
    out = rel.union_relations({"a": a, "b": b})
    assert out.columns == ["source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, "drew", "5", None), ("b", 2, None, "7", "blue")]


def test_pivot_fills_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("L", "blue's")], "size string, color string")
    out = rel.pivot_values(df, ["size"], "color", ["red", "blue", "blue's"])
    rows = {r["size"]: (r["red"], r["blue"], r["blue's"]) for r in out.collect()}
    assert rows == {"S": (1, 1, 0), "M": (1, 0, 0), "L": (0, 0, 1)}


def test_series_and_spine(spark):
    assert [r[0] for r in rel.generate_series(spark, 3).collect()] == [1, 2, 3]
    days = rel.date_spine(spark, "day", "2018-01-01", "2018-01-10").collect()
    assert len(days) == 9


def test_deduplicate_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, "play", 1), (1, "pause", 2), (None, "stop", 1)], "user_id int, event string, version int")
    out = rel.deduplicate(df, ["user_id"], [F.desc("version")])
    assert sorted(((r[0] is None, r[1], r[2]) for r in out.collect())) == [(False, "pause", 2), (True, "stop", 1)]


def test_lines_and_words_match_python_on_random_text(spark):
    import random
    import re

    from tidewater.functions.text import ascii_words

    rnd = random.Random(5)
    alphabet = ["a", "Zz", " ", "  ", "\n", "\r", "\r\n", "é", "1", "_", ".", "x2", "café"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 25))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["lines"], r["words"]) for r in
           df.select("i", split_lines(F.col("t")).alias("lines"), ascii_words(F.col("t")).alias("words")).collect()}
    for i, t in enumerate(texts):
        lines = [] if t == "" else re.split(r"\r\n|\r|\n", t)
        if t.endswith(("\n", "\r")):
            lines = lines[:-1]
        words = [w for w in re.findall(r"\w+", t) if re.fullmatch(r"[A-Za-z]+", w)]
        assert got[i] == (lines, words), repr(t)


def test_parsers_match_python_rules_on_random_input(spark):
    import random
    import re
    from datetime import date as d
    from decimal import Decimal

    rnd = random.Random(11)

    def py_date(t):
        if t is None:
            return None
        shapes = [(r"(\d{4})-(\d{2})-(\d{2})", (1, 2, 3)), (r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3)),
                  (r"(\d{2})/(\d{2})/(\d{4})", (3, 1, 2)),
                  (r"(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", (1, 2, 3))]
        for pattern, (yi, mi, di) in shapes:
            m = re.fullmatch(pattern, t)
            if m:
                try:
                    return d(int(m.group(yi)), int(m.group(mi)), int(m.group(di)))
                except ValueError:
                    return None
        return None

    def py_amount(t):
        if t is None:
            return None
        s = t.strip(" ")
        s = s[1:] if s.startswith("$") else s
        s = re.sub(r" *USD$", "", s)
        if not re.fullmatch(r"(\d{1,3}(,\d{3})+|\d+)(\.\d{1,2})?", s):
            return None
        return Decimal(s.replace(",", "")).quantize(Decimal("0.01"))

    dates, amounts = [], []
    for _ in range(400):
        y, m, dd = rnd.randint(1999, 2025), rnd.randint(0, 13), rnd.randint(0, 32)
        dates.append(rnd.choice([f"{y}-{m:02d}-{dd:02d}", f"{y}/{m}/{dd}", f"{m:02d}/{dd:02d}/{y}",
                                 f"{y}-{m:02d}-{dd:02d} {rnd.randint(0, 25):02d}:{rnd.randint(0, 61):02d}:00",
                                 f"{y}{m:02d}{dd:02d}", "unknown"]))
        n = rnd.randint(0, 2_000_000)
        amounts.append(rnd.choice([str(n), f"${n}", f"{n:,}", f"{n}.{rnd.randint(0, 99):02d}", f"{n} USD",
                                   f" {n} ", f"-{n}", f"{n}.123", "n/a", "1O0"]))
    df = spark.createDataFrame(list(zip(dates, amounts)), "t string, p string")
    rows = df.select("t", "p", parse_date(F.trim("t"), ["iso", "slash_ymd", "us", "iso_time"]).alias("dt"),
                     parse_amount(F.col("p")).alias("amt")).collect()
    for r in rows:
        assert r["dt"] == py_date(r["t"].strip(" ")), r["t"]
        assert r["amt"] == py_amount(r["p"]), r["p"]
