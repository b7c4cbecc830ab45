"""Updates by key and checks that are counted while a table is written."""

import glob
import os

from pyspark.sql import functions as F

from tidewater.operators.quality import count_while_written, quality_gate
from tidewater.sources.sinks import upsert_parquet


def test_updating_one_row_leaves_other_buckets_alone(spark, scratch):
    path = os.path.join(scratch, "gold")
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    assert upsert_parquet(rows, path, ["k"]).count() == 500
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}
    before = files()
    upsert_parquet(rows, path, ["k"])
    assert files() == before
    after = upsert_parquet(rows.withColumn("v", F.when(F.col("k") == 7, "new").otherwise(F.col("v"))), path, ["k"])
    folders = lambda changed: {os.path.dirname(f) for f in changed}
    assert len(folders(files().keys() ^ before.keys())) == 1
    assert sorted(map(tuple, after.collect())) == [(k, "new" if k == 7 else "old") for k in range(500)]


def test_row_checks_are_counted_by_the_write(spark, scratch):
    rows = spark.range(100).repartition(4).select((F.col("id") % 10).alias("x"))
    watched, counted = count_while_written(rows, {"big": F.col("x") > 7, "negative": F.col("x") < 0})
    watched.write.parquet(os.path.join(scratch, "t"))
    gate = quality_gate({"rows": rows.where("x = 1")}, counted.get)
    assert {tuple(r) for r in gate.collect()} == {("big", 20, "fail"), ("negative", 0, "pass"), ("rows", 10, "fail")}
