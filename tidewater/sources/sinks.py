"""Writers for the lake layers.

Overwrites are partition-scoped (dynamic partition overwrite) so a rerun for
one day replaces that day only. Whole-table replacements read their new
content from a reliable checkpoint first, so a table can be rebuilt from
itself without reading files that are being replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage, stored

# Partition column and number of partitions of tables that are updated by key.
BUCKET = "key_bucket"
KEY_BUCKETS = 32


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), file_format: str = "parquet",
                 options: Mapping[str, str] | None = None) -> None:
    """Overwrite a dataset, Parquet by default; with ``partition_by`` only the
    partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite").options(**(options or {})).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(file_format).save(path)


def replace_deliveries(df: DataFrame, path: str, partition_by: Sequence[str], delivery: str, days: Sequence[date],
                       file_format: str = "parquet", options: Mapping[str, str] | None = None, arranged: bool = False) -> None:
    """Write ``df`` in place of all that the dataset at ``path`` holds of the
    deliveries ``days`` (values of its partition column ``delivery``). Partitions
    that those deliveries no longer fill become empty; other deliveries stay.
    Rows are dealt to files of a good size, unless they are ``arranged`` already."""
    spark = df.sparkSession
    stale = []
    if path_exists(spark, path):
        # with its schema, since a dataset without any row has no file to tell it
        held = spark.read.schema(df.schema).format(file_format).load(path).where(F.col(delivery).isin(list(days))).select(*partition_by)
        stale = held.distinct().join(df.select(*partition_by).distinct(), list(partition_by), "left_anti").collect()
    sink_parquet(df if arranged else df.hint("rebalance", *partition_by), path, partition_by, file_format, options)
    nothing = spark.createDataFrame([], df.drop(*partition_by).schema)
    for partition in stale:
        sink_parquet(nothing, "/".join([path.rstrip("/"), *[f"{c}={partition[c]}" for c in partition_by]]), (), file_format, options)


def sink_csv_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """One CSV folder with a header per named report, replacing earlier output."""
    for name, df in reports.items():
        df.write.mode("overwrite").option("header", True).csv(f"{folder.rstrip('/')}/{name}")


def replace_rows(df: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Write ``df`` into the unpartitioned Parquet table at ``path``, replacing
    the stored rows whose ``key_cols`` values occur in ``df`` and keeping the
    others. Returns the table as written."""
    spark = df.sparkSession
    if path_exists(spark, path):
        keys = df.select(*key_cols).distinct()
        kept = spark.read.parquet(path).join(keys, list(key_cols), "left_anti")
        merged = kept.unionByName(df)
    else:
        merged = df
    merged = cut_lineage(merged)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_parquet(df: DataFrame, path: str, key: Sequence[str], buckets: int = KEY_BUCKETS) -> DataFrame:
    """Insert or update ``df`` rows by ``key``, unique in ``df``, in the Parquet
    table at ``path``, and return the table.

    The table is partitioned by a hash bucket of the key. Only buckets with new
    or changed rows are written again; the files of all others stay as they are,
    so reruns change nothing and a crash can't harm what wasn't touched. A table
    keeps the number of ``buckets`` it was created with.
    """
    spark = df.sparkSession
    rows = df.withColumn(BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    if path_exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).select(rows.columns)
        changed = stored(rows.exceptAll(held), "changed-rows")
        touched = [row[0] for row in changed.select(BUCKET).distinct().collect()]  # at most ``buckets``
        kept = held.where(F.col(BUCKET).isin(touched)).join(changed.select(*key), list(key), "left_anti")
        rows = stored(kept.select(rows.columns).unionByName(changed), "touched-buckets")
    sink_parquet(rows.hint("rebalance", BUCKET), path, [BUCKET])
    return spark.read.schema(rows.schema).parquet(path).select(df.columns)


def append_with_ids(df: DataFrame, path: str, id_col: str = "id") -> None:
    """Append a small batch of rows (one model run's metrics or importances) to a
    history table, numbering them after the largest id already stored.

    The numbering window runs in one task, which is fine for run-sized batches
    and is why this writer is only used for them.
    """
    spark = df.sparkSession
    base = 0
    if path_exists(spark, path):
        base = spark.read.parquet(path).agg(F.max(id_col)).first()[0] or 0
    order = Window.orderBy(F.monotonically_increasing_id())
    numbered = df.select((F.lit(base) + F.row_number().over(order)).cast("bigint").alias(id_col),
                         *df.columns)
    numbered.write.mode("append").parquet(path)
