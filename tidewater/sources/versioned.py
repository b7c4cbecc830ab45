"""A stored copy of a table that is refreshed by key buckets, all at once or not at all.

Rows lie in ``rows/refresh=<name>/key_bucket=<n>``. The small table
``refreshes`` names, for every refresh that was completed, the buckets it wrote;
readers take each bucket from its newest completed refresh. A refresh that
breaks off before its single entry is written is never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import bucket_of, differing_buckets
from tidewater.session import stored
from tidewater.sources.sinks import BUCKET, KEY_BUCKETS, path_exists

REFRESHES = "refresh string, number int, buckets int, key_bucket int"


def _current(spark: SparkSession, path: str) -> tuple[int, int, dict[str, list[int]]]:
    """Number of the newest refresh, number of buckets, and which buckets to read
    of which refresh."""
    newest = (spark.read.schema(REFRESHES).parquet(f"{path}/refreshes").groupBy(BUCKET)
              .agg(F.max("number").alias("number"), F.max_by("refresh", "number").alias("refresh"), F.max("buckets").alias("buckets"))
              .collect())  # one row per bucket
    where: dict[str, list[int]] = {}
    for row in newest:
        where.setdefault(row.refresh, []).append(row[BUCKET])
    return max(row.number for row in newest), newest[0].buckets, where


def _write_buckets(rows: DataFrame, path: str, number: int, buckets: int, written: Sequence[int]) -> None:
    """Store ``rows`` as the new content of the buckets ``written``."""
    spark, name = rows.sparkSession, f"r-{uuid.uuid4().hex}"
    rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/rows/refresh={name}")
    entry = spark.createDataFrame([(name, number, buckets, b) for b in written], REFRESHES)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/refreshes")  # one file, which appears whole


def create_copy(df: DataFrame, path: str, key: Sequence[str], buckets: int = KEY_BUCKETS) -> None:
    """Store ``df`` as a new copy at ``path``, dealt to ``buckets`` by ``key``."""
    if path_exists(df.sparkSession, path):
        raise ValueError(f"{path} exists")
    _write_buckets(df.withColumn(BUCKET, bucket_of(key, buckets)), path, 0, buckets, range(buckets))


def read_copy(spark: SparkSession, path: str, schema) -> DataFrame:
    """The copy at ``path`` as its last completed refresh left it; only the
    folders that hold current buckets are read."""
    _, _, where = _current(spark, path)
    current = F.lit(False)
    for refresh, buckets in where.items():
        current = current | ((F.col("refresh") == refresh) & F.col(BUCKET).isin(buckets))
    columns = [field.name for field in schema.fields]
    layout = spark.createDataFrame([], schema).withColumns({"refresh": F.lit(""), BUCKET: F.lit(0)}).schema
    return spark.read.schema(layout).parquet(f"{path}/rows").where(current).select(*columns)


def refresh_copy(source: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Bring the copy at ``path`` up to date with ``source`` and return what was
    applied: ``change`` (insert, update or delete) and the row, as in the source
    or, when deleted, as in the copy.

    ``key`` is unique and never NULL on both sides. Checksums tell which buckets
    differ; only their rows are compared and written again. Equal tables cost
    one aggregate each and write nothing.
    """
    spark, columns = source.sparkSession, source.columns
    number, buckets, _ = _current(spark, path)
    held = read_copy(spark, path, source.schema)
    touched = differing_buckets(source, held, key, columns, buckets)
    here = bucket_of(key, buckets).isin(touched)
    new = source.where(here).select(*key, F.struct(*columns).alias("new"))
    old = held.where(here).select(*key, F.struct(*columns).alias("old"))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~F.col("new").eqNullSafe(F.col("old")), "update"))
    compared = stored(new.join(old, list(key), "full").select(change.alias("change"), "new", "old"), "compared-rows")
    if touched:
        now = compared.where(F.col("new").isNotNull()).select("new.*").withColumn(BUCKET, bucket_of(key, buckets))
        _write_buckets(now, path, number + 1, buckets, touched)
    return compared.where(F.col("change").isNotNull()).select("change", F.coalesce("new", "old").alias("row")).select("change", "row.*")
