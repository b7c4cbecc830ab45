"""Column expressions used across the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the surrogate-key convention writes for a NULL input, when NULLs are
# not read as empty strings.
SURROGATE_NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; a NULL part is skipped with its
    space and two NULLs give the empty string."""
    return F.concat_ws(" ", col_(first), col_(last))


def surrogate_key(cols: Sequence[str | Column], nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the values cast to text and joined by ``-``."""
    fill = F.lit("") if nulls_as_empty else F.lit(SURROGATE_NULL_MARKER)
    parts = [F.coalesce(col_(c).cast("string"), fill) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def url_host(url: str | Column) -> Column:
    """Host (and port) of a URL, with or without a scheme."""
    u = col_(url)
    for scheme in ("android-app://", "http://", "https://"):
        u = F.replace(u, F.lit(scheme), F.lit(""))
    return F.split_part(F.split_part(u, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: str | Column) -> Column:
    """Path after the host without its leading slash, cut before the query;
    empty when the URL has no path."""
    u = col_(url)
    for scheme in ("http://", "https://"):
        u = F.replace(u, F.lit(scheme), F.lit(""))
    slash = F.instr(u, "/")
    after = F.when(slash > 0, F.substring(u, slash + 1, 1 << 30)).otherwise(F.lit(""))
    after = F.when(u.isNull(), None).otherwise(after)
    return F.split_part(after, F.lit("?"), F.lit(1))


def url_parameter(url: str | Column, name: str) -> Column:
    """First value of query parameter ``name``, not decoded; NULL when absent or empty."""
    pattern = r"[?&]" + _regex_quote(name) + r"=([^&]*)"
    value = F.regexp_extract(col_(url), pattern, 1)
    return F.nullif(value, F.lit(""))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def safe_add(cols: Sequence[str | Column]) -> Column:
    """Sum with NULL read as 0."""
    out = None
    for c in cols:
        term = F.coalesce(col_(c), F.lit(0))
        out = term if out is None else out + term
    return out


def safe_subtract(cols: Sequence[str | Column]) -> Column:
    """Left-to-right difference with NULL read as 0."""
    out = None
    for c in cols:
        term = F.coalesce(col_(c), F.lit(0))
        out = term if out is None else out - term
    return out


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """True division; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(col_(num), col_(den))


def width_bucket(value: str | Column, low: float, high: float, buckets: int) -> Column:
    """Equal-width bucket: 0 below ``low``, ``buckets + 1`` at or above ``high``."""
    return F.width_bucket(col_(value), F.lit(low), F.lit(high), F.lit(buckets)).cast("int")


# Earth radius in miles used by the great-circle distance, and miles per km.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance in miles (``mi``) or kilometres (``km``)."""
    la1, lo1, la2, lo2 = (F.radians(col_(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    if unit == "km":
        return miles * F.lit(KM_PER_MILE)
    if unit != "mi":
        raise ValueError("unit must be 'mi' or 'km'")
    return miles


def level(value: str | Column, low: float = 10, high: float = 50) -> Column:
    """'High' above ``high``, 'Medium' above ``low``, otherwise 'Low' (NULL too)."""
    v = col_(value)
    return F.when(v > high, "High").when(v > low, "Medium").otherwise("Low")


DATE_WITH_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                  r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$")


def year_of(text: str | Column) -> Column:
    """Year of a date written as ``YYYY-MM-DD``, optionally followed by ``T`` or a
    space and a time of day (with fractions and a zone, if it has them); NULL
    when it is not a real date."""
    from tidewater.functions.parsing import parse_date

    return F.when(col_(text).rlike(DATE_WITH_TIME), F.year(parse_date(F.substring(col_(text), 1, 10), ["iso"])))


def duration_days(start: str | Column, end: str | Column) -> Column:
    """Length of the interval in days, as a double."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return micros.cast("double") / F.lit(86_400_000_000.0)
