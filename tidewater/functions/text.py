"""Text expressions: line splitting, tokens and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# A run of word characters: Unicode letters, digits and underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"
ASCII_WORD = r"^[A-Za-z]+$"


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``. A final line break starts no empty line
    and an empty text has no lines."""
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = F.substring(text, -1, 1).isin("\n", "\r")
    keep = F.size(parts) - F.when(ends_with_break, 1).otherwise(0)
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.slice(parts, 1, keep))


def split_tokens(line: Column) -> Column:
    """Tokens between single spaces; adjacent spaces give empty tokens."""
    return F.split(line, " ", -1)


def ascii_words(text: Column) -> Column:
    """Maximal runs of word characters made only of ASCII letters."""
    runs = F.regexp_extract_all(text, F.lit(WORD_RUN), 0)
    return F.filter(runs, lambda w: w.rlike(ASCII_WORD))
