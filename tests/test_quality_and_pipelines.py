"""Checks on hand-built rows, and the pipelines' write rules: reruns are
idempotent, gates block writes, loads reject without writing."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from table_compare import data_root
from tidewater.operators import quality as q
from tidewater.plans import retail
from tidewater.sources import bulk_load, paged_feed
from tidewater.sources.sinks import upsert_parquet


def test_exclusive_ranges_with_gaps(spark):
    df = spark.createDataFrame([(1, 0, 2), (1, 2, 5), (1, 7, 9), (2, 0, 5), (2, 3, 8), (3, 4, 1)],
                               "sid int, lo int, hi int")
    out = q.check_exclusive_ranges(df, F.col("lo"), F.col("hi"), ["sid"], [], keep=["sid"])
    got = sorted((r["sid"], r["lower_bound"], r["violation"]) for r in out.collect())
    assert got == [(2, 0, "overlap"), (3, 4, "inverted")]
    strict = q.check_exclusive_ranges(df.where(F.col("sid") == 1), F.col("lo"), F.col("hi"), ["sid"], [],
                                      keep=["sid"], gaps="not_allowed")
    assert [r["lower_bound"] for r in strict.collect()] == [2]


def test_sequential_values(spark):
    df = spark.createDataFrame([("a", 2), ("a", 4), ("a", 6), ("b", 2), ("b", 6)], "col_a string, n int")
    out = q.check_sequential(df, "n", ["col_a"], [F.col("n").asc()], keep=["col_a", "n"], interval=2)
    assert [tuple(r) for r in out.collect()] == [("b", 6, 2)]


def test_not_null_proportion_and_gate(spark):
    rows = [(i, i if i < 5 else None, i if i < 9 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, point_5 int, point_9 int")
    assert q.check_not_null_proportion(df, "point_5", 0.5, 0.5).count() == 0
    assert q.check_not_null_proportion(df, "point_9", 0.91).count() == 1
    gate = q.quality_gate({"ok": q.check_not_null(df, "id"), "bad": q.check_not_null(df, "point_5")})
    assert {r["check_name"]: r["status"] for r in gate.collect()} == {"ok": "pass", "bad": "fail"}
    with pytest.raises(q.QualityGateFailed):
        q.enforce_gate(gate)


def test_equality_detects_seventh_decimal(spark):
    a = spark.createDataFrame([(1, 0.1234567)], "id int, f double")
    b = spark.createDataFrame([(1, 0.1234568)], "id int, f double")
    assert q.check_equality(a, b, ["id", "f"]).count() == 2
    rounded = [df.select("id", F.round("f", 6).alias("f")) for df in (a, b)]
    assert q.check_equality(*rounded, ["id", "f"]).count() == 0


def test_upsert_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "gold")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "client_id bigint, v string")
    upsert_parquet(first, path, ["client_id"])
    upsert_parquet(spark.createDataFrame([(2, "c"), (3, "d")], "client_id bigint, v string"), path, ["client_id"])
    twice = spark.createDataFrame([(2, "c"), (3, "d")], "client_id bigint, v string")
    table = upsert_parquet(twice, path, ["client_id"])
    assert sorted(tuple(r) for r in table.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_retail_pipeline_gate_blocks_gold(spark, scratch):
    root = os.path.join(data_root(), "odd")
    lake = os.path.join(scratch, "lake")
    gate_rows = {r["check_name"]: r["status"] for r in retail.sales_quality_gate_job(spark, root).collect()}
    if all(s == "pass" for s in gate_rows.values()):
        retail.run_retail_pipeline(spark, root, lake)
        assert spark.read.parquet(f"{lake}/gold/user_profiles_enriched").count() > 0
    else:
        with pytest.raises(q.QualityGateFailed):
            retail.run_retail_pipeline(spark, root, lake)
        assert not os.path.exists(f"{lake}/gold/user_profiles_enriched")
    silver = spark.read.parquet(f"{lake}/silver/sales")
    quarantine = spark.read.parquet(f"{lake}/quarantine/sales")
    bronze_n = spark.read.parquet(f"{root}/bronze_sales.parquet").count()
    assert silver.count() + quarantine.count() == bronze_n
    before = sorted(tuple(r) for r in silver.collect())
    retail.write_silver_sales(spark.read.parquet(f"{lake}/bronze/sales"), f"{lake}/silver/sales",
                              f"{lake}/quarantine/sales")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{lake}/silver/sales").collect()) == before


def test_feed_unit_with_malformed_page_lands_nothing(spark, scratch):
    # made-up pages for the test: shop b has a truncated page 2
    t = datetime(2022, 8, 1, 10, 0)
    rows = [(1, "a", date(2022, 8, 1), 1, t, '[{"client":"x","purchase_date":"2022-08-01","product":"TV","price":5}]'),
            (2, "a", date(2022, 8, 1), 2, t, "[]"),
            (3, "a", date(2022, 8, 1), 3, t, '[{"client":"late"}]'),
            (4, "b", date(2022, 8, 1), 1, t, '[{"client":"y","price":"7"}]'),
            (5, "b", date(2022, 8, 1), 2, t, '[{"client":"z"'),
            (6, "b", date(2022, 8, 1), 3, t, "[]"),
            (7, "a", date(2022, 8, 1), 1, datetime(2022, 8, 1, 11),
             '[{"client":"x2","purchase_date":"2022-08-01","product":"TV","price":6}]')]
    pages = spark.createDataFrame(rows, "page_id bigint, feed string, sale_date date, page int, "
                                        "fetched_at timestamp_ntz, body string")
    recs = paged_feed.landed_records(pages).collect()
    assert [(r["feed"], r["client"], r["price"]) for r in recs] == [("a", "x2", "6")]
    assert [tuple(r) for r in paged_feed.failed_units(pages).collect()] == [("b", date(2022, 8, 1))]
    with pytest.raises(paged_feed.FeedUnitsFailed):
        paged_feed.land_sales_pages(pages, os.path.join(scratch, "raw"))
    assert spark.read.text(os.path.join(scratch, "raw")).count() == 1
    typed = paged_feed.convertible_records(pages.where(F.col("feed") == "a"))
    assert typed.first()["price"] == 6
    rejected = pages.where(F.col("page_id") != 7)
    assert paged_feed.convertible_records(rejected).count() == 1
    no_product = pages.where(F.col("page_id") == 2).union(
        spark.createDataFrame([(8, "a", date(2022, 8, 1), 1, t, '[{"client":"q","price":1}]')], pages.schema))
    assert paged_feed.convertible_records(no_product).count() == 0
    assert paged_feed.rejected_pages(no_product).count() == 1


def test_bulk_loads_reject_before_writing(spark, scratch):
    # made-up dump lines for the test, including a short line and, later, one with an extra field
    folder = os.path.join(scratch, "pipe")
    os.makedirs(folder)
    with open(os.path.join(folder, "dump.txt"), "w") as fh:
        fh.write("Id|dump_date|FirstName|LastName|Email|RegistrationDate|State\n")
        fh.write("1|2022-08-01|Ann\n2|2022-08-01||Lee|l@x.org|2022-01-01|CA\n")
    rows = retail.load_customer_dump_file(spark, folder).orderBy("Id").collect()
    assert [(r["Id"], r["FirstName"], r["State"]) for r in rows] == [("1", "Ann", None), ("2", None, "CA")]
    with open(os.path.join(folder, "dump.txt"), "a") as fh:
        fh.write("3|2022-08-01|a|b|c|d|e|extra\n")
    target = os.path.join(scratch, "target")
    with pytest.raises(bulk_load.LoadRejected):
        retail.load_customer_dump_file(spark, folder, target=target)
    assert not os.path.exists(target)

    # made-up tab file for the test: one good line, one with a corrupted timestamp, one with an empty one
    tab = os.path.join(scratch, "tab")
    os.makedirs(tab)
    schema = StructType.fromDDL("id bigint, at timestamp_ntz")
    with open(os.path.join(tab, "t.tsv"), "w") as fh:
        fh.write("id\tat\n1\t08/01/2022 10:00:00\n2\tbad\n3\t\n")
    res = bulk_load.load_delimited_budget(spark, tab, schema, max_errors=1, timestamp_format="MM/dd/yyyy HH:mm:ss")
    assert res.rejected == 1
    assert sorted(r["id"] for r in res.rows.collect()) == [1, 3]
    with pytest.raises(bulk_load.LoadRejected):
        bulk_load.load_delimited_budget(spark, tab, schema, max_errors=0, timestamp_format="MM/dd/yyyy HH:mm:ss")


def test_food_statistics_writes_five_reports(spark, scratch):
    from tidewater.plans import food

    root = os.path.join(data_root(), "sf0.001")
    foods = spark.read.parquet(os.path.join(root, "food_records.parquet"))
    out = os.path.join(scratch, "reports")
    facts = food.run_food_statistics(foods, out)
    food.run_food_statistics(foods, out)
    names = sorted(os.listdir(out))
    assert names == sorted(["nutrient_average", "nutrient_median", "nutrient_food_count",
                            "nutrient_category_total", "food_items_per_year"])
    years = spark.read.option("header", True).csv(os.path.join(out, "food_items_per_year"))
    assert years.agg(F.sum(F.col("foodItemCount").cast("long"))).first()[0] == facts.count()


def test_bronze_reruns_replace_only_their_day(spark, scratch):
    from tidewater.plans import retail as r

    # made-up bronze lines for the test
    day1 = spark.createDataFrame([("1", "2022-08-01", "TV", "10", date(2022, 8, 1))], "CustomerId string, PurchaseDate string, Product string, Price string, file_date date")
    day2 = spark.createDataFrame([("2", "2022-08-02", "TV", "20", date(2022, 8, 2))], day1.schema)
    path = os.path.join(scratch, "bronze")
    r.write_bronze_sales(day1.union(day2), path)
    r.write_bronze_sales(spark.createDataFrame([("3", "2022-08-02", "TV", "30", date(2022, 8, 2))], day1.schema), path)
    got = sorted(r["CustomerId"] for r in spark.read.parquet(path).collect())
    assert got == ["1", "3"]

    dumps = spark.createDataFrame([("1", "A", None, None, None, None, date(2022, 8, 1)),
                                   ("1", "A", None, None, None, None, date(2022, 8, 2))],
                                  "Id string, FirstName string, LastName string, Email string, "
                                  "RegistrationDate string, State string, dump_date date")
    cpath = os.path.join(scratch, "customers")
    r.write_bronze_customers(dumps, cpath)
    r.write_bronze_customers(dumps.where(F.col("dump_date") == date(2022, 8, 2)).withColumn("FirstName", F.lit("B")), cpath)
    rows = sorted((str(x["dump_date"]), x["FirstName"]) for x in spark.read.parquet(cpath).collect())
    assert rows == [("2022-08-01", "A"), ("2022-08-02", "B")]


def test_convert_feed_to_avro_reports_rejects(spark, scratch):
    t = datetime(2022, 8, 1, 10, 0)
    # made-up feed pages for the test: page 2 holds a price written as text
    rows = [(1, "a", date(2022, 8, 1), 1, t, '[{"client":"x","purchase_date":"2022-08-01","product":"TV","price":5}]'),
            (2, "a", date(2022, 8, 1), 2, t, '[{"client":"y","purchase_date":"2022-08-01","product":"TV","price":"5"}]'),
            (3, "a", date(2022, 8, 1), 3, t, "[]")]
    pages = spark.createDataFrame(rows, "page_id bigint, feed string, sale_date date, page int, "
                                        "fetched_at timestamp_ntz, body string")
    out = os.path.join(scratch, "avro")
    rejected = paged_feed.convert_feed_to_avro(pages, out).collect()
    assert [(r["page"], r["reason"]) for r in rejected] == [(2, "price missing or not a 32-bit integer")]
    back = spark.read.format(paged_feed.AVRO_FORMAT).load(out)
    assert [(r["client"], r["price"], r["page"]) for r in back.collect()] == [("x", 5, 1)]


def test_feed_reading_stops_at_gaps(spark):
    t = datetime(2022, 8, 1, 10, 0)
    rec = '[{"client":"c","purchase_date":"2022-08-01","product":"TV","price":1}]'
    # made-up pages for the test: shop a skips page 3, shop b has no page 1
    rows = [(1, "a", date(2022, 8, 1), 1, t, rec), (2, "a", date(2022, 8, 1), 2, t, rec),
            (3, "a", date(2022, 8, 1), 4, t, rec), (4, "a", date(2022, 8, 1), 5, t, "[]"),
            (5, "b", date(2022, 8, 1), 2, t, rec), (6, "b", date(2022, 8, 1), 3, t, "[]")]
    pages = spark.createDataFrame(rows, "page_id bigint, feed string, sale_date date, page int, "
                                        "fetched_at timestamp_ntz, body string")
    got = sorted((r["feed"], r["page"]) for r in paged_feed.landed_records(pages).collect())
    assert got == [("a", 1), ("a", 2)]
    assert paged_feed.failed_units(pages).count() == 0
