"""Catalog tables and lake folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import checkpoint_dir, stored

# Delta encoding and zstd. A rental takes 21 bytes like this, and 36 in a shuffle.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def register_lake_table(spark: SparkSession, path: str, name: str, partition_by: Sequence[str]) -> DataFrame:
    """Keep the Parquet folder at ``path``, partitioned by ``partition_by``, as the
    catalog table ``name``, whose data stay where they are.

    Registering again adds the partitions and columns that have come since
    (NULL in older files) and forgets partitions that are gone. The catalog knows
    every partition, so a filter on them lists no other folder.
    """
    found = spark.read.option("mergeSchema", True).parquet(path)
    columns = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema.fields}
    if spark.catalog.tableExists(name):
        location = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Location")
        if _plain(location) != _plain(path):
            raise ValueError(f"table {name} belongs to {location}")
        added = [ddl for c, ddl in columns.items() if c not in spark.table(name).columns]
        if added:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
    else:
        keys = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE {name} ({', '.join(columns.values())}) USING parquet PARTITIONED BY ({keys}) "
                  f"LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    return spark.table(name)


def _plain(path: str) -> str:
    return path.removeprefix("file:").rstrip("/").replace("//", "/")


def save_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Rebuild the catalog table ``name`` from ``df`` with its files at ``path``, a
    new folder, bucketed by ``key``. Tables with equally many buckets are joined
    and grouped by ``key`` without moving a row. ``key`` should be close to unique,
    since a bucket is read by one task."""
    (df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return df.sparkSession.table(name)


def in_one_partition(df: DataFrame) -> DataFrame:
    """``df`` for the one task that has to read it whole. Many tasks first store the
    rows in compact files, so that this task fetches fewer bytes than from a shuffle;
    a session without a checkpoint folder has no place for them and shuffles."""
    if checkpoint_dir(df.sparkSession) is None:
        return df.repartition(1)
    return stored(df, "compact-rows", COMPACT).coalesce(1)


def export_catalog_table(spark: SparkSession, table: str, path: str, files: int | None = None) -> DataFrame:
    """Write a catalog table to a Parquet folder, replacing its contents; with
    ``files`` the output has that many data files. Returns the folder as read
    back."""
    df = spark.table(table)
    if files == 1:
        df = in_one_partition(df)
    elif files:
        df = df.repartition(files)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
