"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01, fraction: float = 0.05,
             seed: int = 17) -> list:
    """Keys holding at least ``min_share`` of a sample of ``df``. At most
    1 / min_share keys can qualify, so the list has a size bound."""
    sample = df.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = sample.agg(F.count(F.lit(1))).scalar()
    rows = counts.where(F.col("n") >= F.lit(min_share) * total).select(key) \
        .limit(int(1 / min_share) + 1).collect()
    return [r[0] for r in rows]


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot: Sequence | None = None, buckets: int = 32) -> DataFrame:
    """Equi-join on ``key`` where ``small`` has at most one row per key and
    ``big`` may be skewed. Rows of hot keys in ``big`` are spread over
    ``buckets`` salt values by a hash of the row; the matching ``small`` rows
    are repeated once per salt value, and every other key keeps salt 0. Each
    big row still meets its key's small row exactly once, so the result equals
    the plain join."""
    if how not in ("inner", "left"):
        raise ValueError("salted joins support inner and left joins")
    hot = list(hot_keys(big, key) if hot is None else hot)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.withColumn("__salt", F.when(is_hot, F.pmod(row_hash, F.lit(buckets))).otherwise(0))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("__salt", F.explode(salts))
    return salted_big.join(salted_small, [key, "__salt"], how).drop("__salt")
