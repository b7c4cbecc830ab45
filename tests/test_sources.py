"""Sources and sinks on small files written by the tests."""

import glob
import json
import os
import uuid
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tidewater.operators.relational import union_by_pattern
from tidewater.plans import food, rental
from tidewater.sources import catalog, files
from tidewater.sources.sinks import sink_csv_reports


def test_declared_csv_keeps_the_rest_of_a_bad_line(spark, scratch):
    # made-up rental lines for the test; the second holds an unparsable date on purpose
    path = os.path.join(scratch, "r.csv")
    with open(path, "w") as fh:
        fh.write("col1,col2,col3,col4,col5,col6,col7\n")
        fh.write("1,2022-05-01 10:00:00,7,9,,1,2022-05-02 00:00:00\n")
        fh.write("97,n/a,8,9,2022-05-03 10:00:00,2,2022-05-04 00:00:00\n")
    rows = {r["rental_id"]: r for r in rental.scan_rental_csv(spark, path).collect()}
    assert rows[1]["return_date"] is None and rows[1]["rental_date"] is not None
    assert rows[97]["rental_date"] is None and rows[97]["inventory_id"] == 8 and rows[97]["staff_id"] == 2


def test_nested_json_documents_skip_empty_files(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    doc = {"foods": [{"fdcId": 1, "description": "Mix", "dataType": "Branded", "foodCategory": None,
                      "publishedDate": "2020-05-15",
                      "foodNutrients": [{"nutrientName": "Energy", "value": 301.1, "unitName": "kcal"}]},
                     {"fdcId": 2, "description": "Oat", "dataType": "Foundation", "foodCategory": "Grain",
                      "publishedDate": None, "foodNutrients": []}]}
    with open(os.path.join(folder, "a.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    open(os.path.join(folder, "empty.json"), "w").close()
    rows = {r["fdcId"]: r for r in food.scan_food_documents(spark, os.path.join(folder, "*.json")).collect()}
    assert set(rows) == {1, 2}
    assert rows[2]["foodNutrients"] == [] and rows[1]["foodCategory"] is None
    assert rows[1]["foodNutrients"][0]["unitName"] == "kcal"


def test_lake_table_merges_new_columns(spark, scratch):
    path = os.path.join(scratch, "lake")
    old = spark.createDataFrame([(1, date(2022, 8, 1))], "client_id bigint, purchase_date date")
    new = spark.createDataFrame([(2, "web", date(2022, 9, 1))], "client_id bigint, channel string, purchase_date date")
    old.write.partitionBy("purchase_date").parquet(path)
    new.write.mode("append").partitionBy("purchase_date").parquet(path)
    got = sorted(tuple(r) for r in catalog.register_lake_table(spark, path, "lake_t", ["purchase_date"])
                 .select("client_id", "channel", "purchase_date").collect())
    assert got == [(1, None, date(2022, 8, 1)), (2, "web", date(2022, 9, 1))]
    assert spark.table("lake_t").count() == 2


def test_export_writes_one_file_and_replaces(spark, scratch):
    spark.range(100).withColumn("x", F.col("id") * 2).repartition(5).createOrReplaceTempView("export_src")
    out = os.path.join(scratch, "export")
    catalog.export_catalog_table(spark, "export_src", out, files=1)
    back = catalog.export_catalog_table(spark, "export_src", out, files=1)
    assert back.count() == 100
    assert len(glob.glob(os.path.join(out, "*.parquet"))) == 1


def test_task_that_writes_one_file_reads_few_bytes(spark):
    second = F.timestamp_seconds(F.lit(1_650_000_000) + F.floor(F.rand(1) * 20_000_000)).cast("timestamp_ntz")
    rows = spark.range(0, 200_000, 1, 4).select("id", second.alias("begun"), (second + F.expr("interval 1 hour")).alias("ended"))
    one = catalog.in_one_partition(rows)
    assert one.rdd.getNumPartitions() == 1 and one.count() == 200_000
    # in a shuffle a row has 32 bytes before compression: 8 for each value and 8 for the null flags
    assert sum(os.path.getsize(urlparse(f).path) for f in one.inputFiles()) < 14 * 200_000


def test_single_file_keeps_values_of_all_types(spark, scratch):
    rows = spark.sql("""
        SELECT id, IF(id % 3 = 0, NULL, CAST(id * 1.25 AS DECIMAL(38, 4))) AS exact, CAST(id AS DECIMAL(7, 2)) AS price, id % 2 = 0 AS even,
               ENCODE(STRING(id), 'UTF-8') AS raw, id / 7 AS share, DATE_ADD(DATE'0001-01-01', CAST(id AS INT)) AS day, CAST(id AS TIMESTAMP) AS moment,
               IF(id % 5 = 0, NULL, CONCAT('ü', id)) AS name, IF(id = 1, NULL, ARRAY(id, NULL)) AS list,
               NAMED_STRUCT('a', CAST(id AS SMALLINT), 'b', ARRAY(NAMED_STRUCT('c', STRING(id)))) AS nested, MAKE_DT_INTERVAL(0, 0, 0, id) AS gap
        FROM RANGE(0, 50, 1, 3)""")
    for name, df in (("full", rows), ("empty", rows.where("id < 0"))):
        df.createOrReplaceTempView("export_types")
        back = catalog.export_catalog_table(spark, "export_types", os.path.join(scratch, name), files=1)
        assert back.dtypes == rows.dtypes
        assert back.orderBy("id").collect() == df.orderBy("id").collect()
        assert len(glob.glob(os.path.join(scratch, name, "*.parquet"))) == 1


def test_union_by_pattern_reads_matching_shards(spark):
    a = spark.createDataFrame([("1",)], "CustomerId string")
    a.createOrReplaceTempView("shard_sales_20220801")
    a.createOrReplaceTempView("SHARD_sales_20220802")
    a.createOrReplaceTempView("shard_sales_tmp")
    out = union_by_pattern(spark, "shard_sales_2022%")
    assert sorted(r["source_relation"] for r in out.collect()) == ["shard_sales_20220801", "shard_sales_20220802"]


def test_csv_reports_replace_earlier_output(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    sink_csv_reports({"one": df}, scratch)
    sink_csv_reports({"one": df}, scratch)
    back = spark.read.option("header", True).csv(os.path.join(scratch, "one"))
    assert back.count() == 1 and back.columns == ["k", "n"]


def test_multiline_json_array(spark, scratch):
    path = os.path.join(scratch, "arr.json")
    with open(path, "w") as fh:
        fh.write('[\n {"client": "a", "price": 1},\n {"client": "b", "price": 2}\n]\n')
    assert files.scan_json_multiline(spark, path).count() == 2
