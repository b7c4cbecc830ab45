"""Text corpus statistics over documents read line by line, and web page URL
parts. Lines are split with built-in expressions, so whole documents are
processed inside the JVM; only the user row function runs in Python."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import url_host, url_parameter, url_path
from tidewater.functions.text import ascii_words, split_lines, split_tokens
from tidewater.operators.udf import flat_map_rows
from tidewater.session import read_table

_BREAK = re.compile(r"\r\n|\r|\n")


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line_no, line): one row per line, numbered from 1."""
    return (docs.select(id_col, F.posexplode(split_lines(F.col(text_col))).alias("pos", "line"))
            .select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, one row per line (``value``); the reader splits on
    LF, CR LF and CR."""
    return spark.read.text(path)


def line_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Line count, total characters (code points), longest line and empty lines."""
    n = F.length(F.col(line_col))
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("chars"),
                     F.max(n).cast("int").alias("longest"),
                     F.count_if(n == 0).cast("bigint").alias("empty_lines"))


def grep_lines(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """Lines containing ``needle`` literally (case-sensitive)."""
    return lines.where(F.col(line_col).contains(needle))


def token_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each space-separated token; empty tokens count too."""
    return (lines.select(F.explode(split_tokens(F.col(line_col))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Case-sensitive counts of words made only of ASCII letters. Line breaks
    are not word characters, so whole texts are scanned without splitting."""
    return (docs.select(F.explode(ascii_words(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def page_url_parts(pages: DataFrame, parameter: str = "utm_source") -> DataFrame:
    return pages.select("page_id", "url", url_host("url").alias("url_host"),
                        url_path("url").alias("url_path"),
                        url_parameter("url", parameter).alias(parameter))


def line_rows(row: dict) -> Iterator[dict]:
    """A row function: one output row per line of the document's text."""
    text = row["text"]
    if not text:
        return
    parts = _BREAK.split(text)
    if text.endswith(("\n", "\r")):
        parts = parts[:-1]
    for i, line in enumerate(parts, 1):
        yield {"doc_id": row["doc_id"], "lang": row["lang"], "line_no": i, "line": line}


def document_line_explode(docs: DataFrame, fn=line_rows) -> DataFrame:
    """Documents flat-mapped through a row function that emits lines."""
    return flat_map_rows(docs.select("doc_id", "lang", "text"), fn,
                         "doc_id bigint, lang string, line_no int, line string")


# ---------------------------------------------------------------- jobs over a table folder

def _lines(spark, root):
    return document_lines(read_table(spark, root, "documents", spread_out=True))


def log_line_stats_job(spark, root):
    return line_stats(_lines(spark, root))


def log_grep_job(spark, root, needle: str = "License"):
    return grep_lines(_lines(spark, root), needle)


def token_counts_job(spark, root):
    return token_counts(_lines(spark, root))


def word_counts_job(spark, root):
    return word_counts(read_table(spark, root, "documents", spread_out=True))


def page_url_parts_job(spark, root):
    return page_url_parts(read_table(spark, root, "pages", spread_out=True))


def document_line_explode_job(spark, root):
    return document_line_explode(read_table(spark, root, "documents", spread_out=True))
