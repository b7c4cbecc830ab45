"""Reproducible sampling and splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.training import hash_fraction


_STEPS = 1 << 53


def row_fraction(keys: Sequence[str | Column], seed: int) -> Column:
    """A reproducible value in [0, 1) from the columns that identify a row."""
    return F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(_STEPS)) / F.lit(float(_STEPS))


def file_row() -> list[Column]:
    """What identifies a row of a Parquet table without a key: its file and its
    place there, however the file is split. For frames read straight from files."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def sample_fraction(df: DataFrame, fraction: float, seed: int, keys: Sequence[str | Column]) -> DataFrame:
    """Bernoulli sample without replacement, decided by a seeded hash of ``keys``:
    the same rows on any cluster."""
    return df.where(row_fraction(keys, seed) < fraction)


def sample_stratified(df: DataFrame, col: str, fractions: Mapping, seed: int, keys: Sequence[str | Column]) -> DataFrame:
    """A rate per stratum, decided like ``sample_fraction``; rows of unlisted
    strata are dropped."""
    rate = F.lit(0.0)
    for stratum, fraction in fractions.items():
        rate = F.when(F.col(col) == F.lit(stratum), F.lit(float(fraction))).otherwise(rate)
    return df.where(row_fraction(keys, seed) < rate)


def random_split(df: DataFrame, key: str, weights: Sequence[float], seed: int,
                 part_col: str = "part") -> DataFrame:
    """Adds ``part`` (0, 1, ...) with probabilities ``weights``, decided by a
    seeded hash of ``key``: every row lands in exactly one part, reproducibly
    and independently of partitioning."""
    total = float(sum(weights))
    u = hash_fraction(key, seed)
    expr = None
    edge = 0.0
    for i, w in enumerate(weights[:-1]):
        edge += w / total
        expr = (F.when(u < F.lit(edge), i) if expr is None else expr.when(u < F.lit(edge), i))
    last = len(weights) - 1
    expr = F.lit(last) if expr is None else expr.otherwise(last)
    return df.withColumn(part_col, expr.cast("int"))
