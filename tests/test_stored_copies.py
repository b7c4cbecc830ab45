"""Tables kept up to date in place: copies, published days, catalog tables and
daily summaries. All rows are made up for the tests."""

import glob
import os
import uuid
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.operators import quality as q
from tidewater.operators.relational import pivot_values
from tidewater.plans import buyers
from tidewater.sources import catalog, versioned


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _table(spark, rows):
    return spark.createDataFrame(rows, "k long, a string, b string")


def test_refresh_applies_changes_and_leaves_equal_buckets(spark, scratch):
    path = os.path.join(scratch, "copy")
    old = [(k, "x", None) for k in range(200)]
    versioned.create_copy(_table(spark, old), path, ["k"], buckets=16)
    new = [r for r in old if r[0] != 3] + [(900, "new", "row")]
    new[new.index((5, "x", None))] = (5, None, "x")  # the value moved to the other column
    source = _table(spark, new)
    assert _rows(versioned.refresh_copy(source, path, ["k"])) == [
        ("delete", 3, "x", None), ("insert", 900, "new", "row"), ("update", 5, None, "x")]
    assert _rows(versioned.read_copy(spark, path, source.schema)) == sorted(new, key=str)
    files = glob.glob(f"{path}/rows/*/*/*.parquet")
    assert len(glob.glob(f"{path}/rows/*/key_bucket=*")) <= 16 + 3
    assert versioned.refresh_copy(source, path, ["k"]).isEmpty()
    assert glob.glob(f"{path}/rows/*/*/*.parquet") == files


def test_refresh_that_breaks_off_is_not_seen(spark, scratch):
    path = os.path.join(scratch, "copy")
    source = _table(spark, [(1, "a", "b"), (2, "c", "d")])
    versioned.create_copy(source, path, ["k"], buckets=4)
    changed = source.withColumn("a", F.lit("z"))
    # the rows are written, the entry that makes them count is not
    changed.withColumn("key_bucket", q.bucket_of(["k"], 4)).write.partitionBy("key_bucket").parquet(f"{path}/rows/refresh=r-lost")
    assert _rows(versioned.read_copy(spark, path, source.schema)) == _rows(source)
    assert versioned.refresh_copy(changed, path, ["k"]).count() == 2
    assert versioned.refresh_copy(changed.limit(0), path, ["k"]).count() == 2
    assert versioned.read_copy(spark, path, source.schema).isEmpty()


def test_equality_by_checksums_finds_the_changed_row(spark):
    a = _table(spark, [(k, str(k), None) for k in range(300)])
    b = a.withColumn("b", F.when(F.col("k") == 7, F.col("a"))).withColumn("a", F.when(F.col("k") != 7, F.col("a")))
    assert q.differing_buckets(a, a, ["k"], a.columns, 32) == []
    assert len(q.differing_buckets(a, b, ["k"], a.columns, 32)) == 1
    assert _rows(q.check_equality(a, b, key=["k"])) == _rows(q.check_equality(a, b)) == [
        ("a_minus_b", 7, "7", None), ("b_minus_a", 7, None, "7")]
    with pytest.raises(ValueError):
        q.check_equality(a, b, columns=["k"], exclude=["a"])


def test_registering_again_adds_partitions_and_columns(spark, scratch):
    path, name = os.path.join(scratch, "lake"), f"lake_{uuid.uuid4().hex[:8]}"
    spark.sql("SELECT 1 AS x, 1 AS day").write.partitionBy("day").parquet(path)
    assert catalog.register_lake_table(spark, path, name, ["day"]).count() == 1
    spark.sql("SELECT 2 AS x, 'web' AS channel, 2 AS day").write.mode("append").partitionBy("day").parquet(path)
    table = catalog.register_lake_table(spark, path, name, ["day"])
    assert _rows(table.select("x", "channel", "day")) == [(1, None, 1), (2, "web", 2)]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()] == ["day=1", "day=2"]
    plan = table.where("day = 2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    other = os.path.join(scratch, "other")
    spark.range(1).write.parquet(f"{other}/day=1")
    with pytest.raises(ValueError):
        catalog.register_lake_table(spark, other, name, ["day"])


SILVER = "client_id bigint, purchase_date date, product_name string, price decimal(18,2)"


def test_buyer_tables_join_without_moving_rows(spark, scratch):
    silver = spark.createDataFrame([(i % 50, date(2022, 8, 1), "TV", None) for i in range(200)], SILVER)
    gold = spark.range(60).select(F.col("id").alias("client_id"), *[F.lit("x").alias(c) for c in (
        "first_name", "last_name", "email", "phone_number", "state")])
    purchases, customers = buyers.save_buyer_tables(silver, gold, scratch, f"t{uuid.uuid4().hex[:8]}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = buyers.buyer_notification_list(purchases, customers)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert report.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_trailing_profile_stays_near_the_exact_one(spark, scratch):
    start = date(2022, 7, 1)
    sales = [(i * 7919 % 900, start + timedelta(days=i * i % 45), "TV", i * 31 % 2000) for i in range(6000) if i * i % 45 != 10]
    silver = spark.createDataFrame(sales, SILVER.replace("decimal(18,2)", "int")).withColumn("price", F.col("price").cast("decimal(18,2)"))
    late = (5000, start + timedelta(days=4), "TV", 1)
    days = sorted({s[1] for s in sales})
    buyers.summarise_days(silver, scratch + "/s", days)
    silver = silver.unionByName(spark.createDataFrame([late], silver.schema.simpleString()[7:-1].replace("decimal(18,2)", "int"))
                                .withColumn("price", F.col("price").cast("decimal(18,2)")))
    summaries = buyers.summarise_days(silver, scratch + "/s", [late[1]])
    got = {r.purchase_date: r for r in buyers.trailing_sales_profile(summaries).collect()}
    assert sorted(got) == days
    for day, row in got.items():
        window = [s for s in [*sales, late] if timedelta(0) <= day - s[1] < timedelta(days=30)]
        prices, exact = sorted(s[3] for s in window), len({s[0] for s in window})
        assert (row["items"], row.revenue, row.min_price, row.max_price) == (len(window), sum(prices), prices[0], prices[-1])
        assert abs(row.buyers - exact) <= max(1, 0.05 * exact)
        at = [i for i, p in enumerate(prices, 1) if p == row.median_price]
        assert at and min(abs(i - len(prices) / 2) for i in at) <= 0.02 * len(prices) + 1
