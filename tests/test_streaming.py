"""Streaming loaders: restarts neither lose nor duplicate rows."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from tidewater.streaming import file_arrivals, messages

HEADER = "CustomerId,PurchaseDate,Product,Price\n"


def _write(folder, day, lines):
    # made-up sales lines for the test
    with open(os.path.join(folder, f"sales_{day}.csv"), "w") as fh:
        fh.write(HEADER + "".join(lines))


def test_file_arrivals_exactly_once(spark, scratch):
    watch, target, ckpt = (os.path.join(scratch, p) for p in ("in", "bronze", "ckpt"))
    os.makedirs(watch)
    _write(watch, "2022-08-01", ["1,2022-08-01,TV,10\n", " 7 ,,Phone,\"1,200\"\n"])

    def run():
        file_arrivals.load_file_arrivals(file_arrivals.sales_file_stream(spark, watch), target, ckpt)

    run()
    _write(watch, "2022-08-02", ["2,2022-08-02,Kettle,5\n"])
    run()
    run()
    rows = spark.read.parquet(target).orderBy("file_date", "CustomerId").collect()
    assert [(r["CustomerId"], r["PurchaseDate"], r["Price"], str(r["file_date"])) for r in rows] == [
        (" 7 ", None, "1,200", "2022-08-01"), ("1", "2022-08-01", "10", "2022-08-01"),
        ("2", "2022-08-02", "5", "2022-08-02")]


def test_silver_stream_replay_overwrites_its_batch(spark, scratch):
    watch, lake, ckpt = (os.path.join(scratch, p) for p in ("in", "lake", "ckpt"))
    os.makedirs(watch)
    _write(watch, "2022-08-01", ["1,2022-08-01,tv,10\n", "2,2022-08-01,TV,20\n", "x,2022-08-01,TV,1\n"])

    def run():
        file_arrivals.silver_sales_stream(file_arrivals.sales_file_stream(spark, watch), lake, ckpt)

    run()
    _write(watch, "2022-08-02", ["3,2022-08-02,TV,30\n", "4,2022-08-02,Tv,40\n"])
    run()
    silver = file_arrivals.read_silver_sales(spark, lake)
    assert silver.count() == 4
    assert {r[0] for r in silver.select(F.lower("product_name")).collect()} == {"tv"}
    quarantine = spark.read.parquet(os.path.join(lake, "quarantine", "sales"))
    assert quarantine.count() == 1
    run()
    assert file_arrivals.read_silver_sales(spark, lake).count() == 4


def test_decode_message_files_resume(spark, scratch):
    inbox, target, ckpt = (os.path.join(scratch, p) for p in ("inbox", "out", "ckpt"))
    schema = messages.MESSAGE_SCHEMA
    first = spark.createDataFrame([(b"k1", "hé".encode(), "t", 0, 0, datetime(2022, 8, 1))], schema)
    first.write.parquet(os.path.join(inbox, "a"))
    messages.write_decoded(messages.message_files(spark, os.path.join(inbox, "*")), target, ckpt)
    second = spark.createDataFrame([(b"k2", b"v2", "t", 0, 1, datetime(2022, 8, 1))], schema)
    second.write.parquet(os.path.join(inbox, "b"))
    messages.write_decoded(messages.message_files(spark, os.path.join(inbox, "*")), target, ckpt)
    got = sorted((r["key"], r["value"], r["offset"]) for r in spark.read.parquet(target).collect())
    assert got == [("k1", "hé", 0), ("k2", "v2", 1)]


def test_streaming_spelling_uses_rows_seen_so_far(spark, scratch):
    watch, lake, ckpt = (os.path.join(scratch, p) for p in ("in", "lake", "ckpt"))
    os.makedirs(watch)
    _write(watch, "2022-08-01", ["1,2022-08-01,tv,1\n", "2,2022-08-01,tv,1\n", "3,2022-08-01,TV,1\n"])

    def run():
        file_arrivals.silver_sales_stream(file_arrivals.sales_file_stream(spark, watch), lake, ckpt)

    run()
    _write(watch, "2022-08-02", ["4,2022-08-02,TV,1\n", "5,2022-08-02,TV,1\n", "6,2022-08-02,TV,1\n"])
    run()
    got = sorted((r["client_id"], r["product_name"]) for r in file_arrivals.read_silver_sales(spark, lake).collect())
    assert got == [(1, "tv"), (2, "tv"), (3, "tv"), (4, "TV"), (5, "TV"), (6, "TV")]
