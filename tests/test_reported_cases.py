"""Single cases that once went wrong, on made-up rows."""

import json
import itertools
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.columns import year_of
from tidewater.operators.sampling import file_row, sample_fraction, sample_stratified
from tidewater.operators.udf import flat_map_rows
from tidewater.plans import retail
from tidewater.session import cut_lineage
from tidewater.sources import bulk_load, paged_feed
from tidewater.sources.paged_api import _PagedReader

BRONZE = "CustomerId string, PurchaseDate string, Product string, Price string, file_date date"


def test_a_date_may_carry_any_time_of_day(spark):
    texts = ["2020-01-02", "2020-01-02 10:00:00", "2020-01-02T10:00:00.000", "2020-01-02T10:00:00Z", "2020-02-30", "2020-01-02x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(year_of("t")).collect()] == [2020] * 4 + [None] * 2


def test_only_the_first_line_is_the_header(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "w") as file:
        file.write("a|n\nx|1\na|n2\ny\n")
    text = StructType.fromDDL("a string, n string")
    assert [tuple(r) for r in bulk_load.load_delimited_fill(spark, path, text).collect()] == [("x", "1"), ("a", "n2"), ("y", None)]
    with open(path, "w") as file:
        file.write("a|n\na|n\n")
    assert bulk_load.load_delimited_budget(spark, path, text, sep="|").rows.count() == 1
    with pytest.raises(bulk_load.LoadRejected):
        bulk_load.load_delimited_fill(spark, path, StructType.fromDDL("a string, n bigint"))


def test_samples_do_not_depend_on_how_files_split(spark, scratch):
    spark.range(20_000).select((F.col("id") % 7).alias("v"), "id").coalesce(1).write.option("parquet.block.size", 20_000).parquet(scratch + "/t")
    found = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        df = spark.read.parquet(scratch + "/t")
        found.append((sorted(map(tuple, sample_fraction(df, 0.1, 7, file_row()).collect())),
                      sorted(map(tuple, sample_stratified(df, "v", {1: 0.5, 2: 0.1}, 3, ["id"]).collect()))))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]
    assert 1800 < len(found[0][0]) < 2200 and {v for v, _ in found[0][1]} == {1, 2}


def test_row_functions_see_null_as_none(spark):
    df = spark.createDataFrame([(1, None), (None, 2.5)], "a bigint, b double")
    rows = flat_map_rows(df, lambda row: [{"seen": repr(row["a"]) + repr(row["b"])}], "seen string").collect()
    assert sorted(r.seen for r in rows) == ["1None", "None2.5"]


def test_silver_reads_ids_with_tabs_and_keeps_late_sales(spark, scratch):
    days = [[("\t7\n", "2022-09-01", "TV", "5", date(2022, 9, 1)), ("8", "2022-09-01", "tv", "6", date(2022, 9, 1))],
            [("9", "2022-09-01", "TV ", "7", date(2022, 9, 2))]]
    for rows in [*days, days[1]]:
        retail.write_silver_sales(spark.createDataFrame(rows, BRONZE), scratch + "/silver", scratch + "/quarantine")
    assert sorted(r.client_id for r in spark.read.parquet(scratch + "/silver").collect()) == [7, 8, 9]


def test_spellings_are_broadcast(spark, scratch):
    spark.createDataFrame([("7", "2022-09-01", "TV", "5", date(2022, 9, 1))], BRONZE).write.parquet(scratch + "/bronze")
    plan = retail.silver_sales(spark.read.parquet(scratch + "/bronze"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


FEED = "page_id bigint, feed string, sale_date date, page int, fetched_at timestamp, body string"


def test_landed_values_keep_their_text(spark):
    body = '[{"client":" É ","product":{"b":1,"a":2},\n"price":346.50},{"client":null,"price":1e3},{"price":"7"}]'
    pages = spark.createDataFrame([(1, 's"}', date(2022, 8, 1), 1, datetime(2022, 8, 1), body)], FEED)
    rows = paged_feed.landed_records(pages).orderBy("record_no").collect()
    assert [(r.feed, r.client, r.product, r.price) for r in rows] == [
        ('s"}', " É ", '{"b":1,"a":2}', "346.50"), ('s"}', None, None, "1e3"), ('s"}', None, None, "7")]


def test_first_avro_load_starts_no_process_per_file(spark, scratch, monkeypatch):
    # made-up sales for the test
    names = ["x", "é" * 90, "", 'a"b']
    sales = [{"client": c, "purchase_date": "2022-08-01", "product": "TV", "price": p}
             for c, p in zip(names, (5, -(1 << 31), (1 << 31) - 1, 64))]
    feeds = ['s/1="%', "shop é"]
    rows = [(10 * i + n, feed, date(2022, 8, 1), n, datetime(2022, 8, 1), json.dumps(sales[:n + 1]))
            for i, feed in enumerate(feeds) for n in (1, 2, 3)]
    monkeypatch.setattr(paged_feed, "replace_deliveries", None)
    pages = spark.createDataFrame(rows, FEED)
    assert paged_feed.convert_feed_to_avro(pages, scratch + "/avro").count() == 0
    back = spark.read.format(paged_feed.AVRO_FORMAT).load(scratch + "/avro")
    columns = ["feed", "page", "client", "purchase_date", "product", "price"]
    assert sorted(map(tuple, back.select(columns).collect())) == sorted(
        (r[1], r[3], *s.values()) for r in rows for s in sales[:r[3] + 1])
    assert len(back.inputFiles()) == len(rows)


def test_rejected_page_leaves_no_old_avro(spark, scratch):
    good = '[{"client":"x","purchase_date":"2022-08-01","product":"TV","price":5}]'
    for second, files in ((good, 2), (good.replace("5", "null"), 1)):
        rows = [(n, "s", date(2022, 8, 1), n, datetime(2022, 8, 1), b) for n, b in ((1, good), (2, second))]
        rejected = paged_feed.convert_feed_to_avro(spark.createDataFrame(rows, FEED), scratch + "/avro")
        assert rejected.count() == 2 - files
        assert spark.read.format(paged_feed.AVRO_FORMAT).load(scratch + "/avro").count() == files


def test_a_feed_is_read_until_its_empty_page():
    reader = _PagedReader(["d"], lambda day, page: [{"n": page}] if page <= 10_050 else [])
    rows = reader.read(reader.partitions()[0])
    assert sum(1 for _ in itertools.islice(rows, 20_000)) == 10_050


def test_lineage_is_not_kept_silently(spark, monkeypatch):
    monkeypatch.setattr("tidewater.session.checkpoint_dir", lambda session: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cut_lineage(spark.range(1))


def test_feed_load_report(spark):
    good = '[{"client":"x","purchase_date":"2022-08-01","product":"TV","price":5}]'
    bodies = {"whole": [good, good, "[]"], "mixed": [good, good.replace("5", "null"), "[]"], "torn": [good, "[{"], "late": []}
    rows = [(n, feed, date(2022, 8, 1), page, datetime(2022, 8, 1), body)
            for n, (feed, page, body) in enumerate((f, p, b) for f, bs in bodies.items() for p, b in enumerate(bs, 1))]
    rows += [(90, "late", date(2022, 8, 1), 2, datetime(2022, 8, 1), good), (91, "whole", date(2022, 8, 1), 1, datetime(2022, 8, 2), good)]
    report = {r[0]: tuple(r[2:]) for r in paged_feed.feed_load_report(spark.createDataFrame(rows, FEED)).collect()}
    assert report == {"whole": (2, 2, 0, 2, "complete"), "mixed": (2, 2, 1, 1, "partial"),
                      "torn": (0, 0, 0, 0, "failed"), "late": (0, 0, 0, 0, "complete")}


def test_high_value_sales_keep_their_source(spark):
    silver = spark.createDataFrame([(1, 999), (2, 1000)], "client_id bigint, price int")
    feed = spark.createDataFrame([("s", 5000), ("s", None)], "feed string, price int")
    rows = retail.high_value_sales_union(silver, feed).collect()
    assert sorted((r.source_relation, r.price) for r in rows) == [("feed_sales", 5000), ("silver_sales", 1000)]


def test_landed_pages_keep_their_order_and_text(spark, scratch):
    # made-up feed pages for the test
    bodies = [f'[{{"client":"é{n}"}}]' for n in range(1, 40)]
    rows = [(n, "s/1", date(2022, 8, 1), n, datetime(2022, 8, 1), b) for n, b in enumerate(bodies, 1)]
    for _ in range(2):  # a second landing replaces the first
        paged_feed.land_sales_pages(spark.createDataFrame(rows, FEED), scratch + "/raw")
        landed = spark.read.text(scratch + "/raw")
        lines = landed.select("value", "feed", "_metadata.file_name", "_metadata.file_block_start").collect()
        assert sorted(r.value for r in lines) == sorted(bodies) and {r.feed for r in lines} == {"s/1"}
        files = sorted({r.file_name for r in lines})
        assert [r.value for f in files for r in lines if r.file_name == f] == bodies
