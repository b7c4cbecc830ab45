"""Parsing of dirty text fields into typed values, as column expressions.

Each parser accepts an exact set of shapes (checked with an anchored regular
expression) and validates calendar dates, so nothing depends on a lenient
date parser. Unreadable input gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date shapes understood by parse_date: name -> (shape, Spark datetime pattern).
DATE_SHAPES = {
    "iso": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    "iso_time": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", "yyyy-MM-dd HH:mm:ss"),
    "slash_ymd": (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    "slash_ymd_padded": (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    "us": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    "iso_t": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
}

WHITE_SPACE = " \t\n\v\f\r"
WHOLE_NUMBER = r"^[0-9]+$"
# Amount with optional thousands commas and at most two decimals.
AMOUNT = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?$"


def parse_date(text: Column, shapes: Sequence[str]) -> Column:
    """Date from ``text`` in the first of ``shapes`` it matches; NULL unless it
    is a real calendar date (Spark's datetime parser resolves strictly).

    Each format is one shape test and one parse, which keeps the expression
    small: filters on it stay inside whole-stage code generation.
    """
    out = None
    for name in shapes:
        shape, pattern = DATE_SHAPES[name]
        if "H" in pattern:
            value = F.to_date(F.try_to_timestamp(text, F.lit(pattern)))
        else:
            value = F.try_to_date(text, pattern)
        out = F.when(text.rlike(shape), value) if out is None else out.when(text.rlike(shape), value)
    return out


def trimmed(text: str | Column) -> Column:
    """Text without surrounding white space, tabs and line breaks included."""
    return F.trim(text, F.lit(WHITE_SPACE))


def parse_whole_number(text: Column) -> Column:
    """Non-negative whole number written with digits only, as bigint."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def strip_amount(text: Column) -> Column:
    """Amount text without surrounding spaces, a leading ``$`` and a trailing ``USD``."""
    t = trimmed(text)
    t = F.regexp_replace(t, r"^\$", "")
    return F.regexp_replace(t, r" *USD$", "")


def parse_amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Non-negative amount with at most two decimals, as a decimal."""
    t = strip_amount(text)
    return F.when(t.rlike(AMOUNT),
                  F.replace(t, F.lit(","), F.lit("")).try_cast(f"decimal({precision},{scale})"))


def blank_to_null(text: Column) -> Column:
    """Empty text becomes NULL; nothing is trimmed."""
    return F.nullif(text, F.lit(""))


def trimmed_or_null(text: Column) -> Column:
    """Text without surrounding spaces; empty becomes NULL."""
    return F.nullif(trimmed(text), F.lit(""))
