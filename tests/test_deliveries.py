"""Deliveries loaded, corrected and reported on; all rows are made up for the tests."""

import os
from datetime import date, datetime

from tidewater.plans import retail
from tidewater.sources.bulk_load import FileLoad, load_tables
from tidewater.streaming import file_arrivals

BRONZE = "CustomerId string, PurchaseDate string, Product string, Price string, file_date date"
FIRST, SECOND = date(2022, 9, 1), date(2022, 9, 2)


def _silver(spark, path):
    return sorted((r.client_id, str(r.purchase_date), r.product_name, int(r.price)) for r in spark.read.parquet(path).collect())


def test_corrected_day_replaces_only_what_its_file_brought(spark, scratch):
    paths = [f"{scratch}/{layer}" for layer in ("bronze", "silver", "quarantine")]
    lines = [("1", "2022-09-01", "TV", "5", FIRST), ("2", "2022-09-01", "TV", "6", SECOND), ("3", "2022-08-30", "TV", "7", SECOND),
             ("4", "2022-09-02", "TV", "", SECOND)]
    retail.write_bronze_sales(spark.createDataFrame(lines, BRONZE), paths[0])
    retail.write_silver_sales(spark.read.parquet(paths[0]), *paths[1:])
    assert spark.read.parquet(paths[2]).count() == 1
    corrected = spark.createDataFrame([("2", "2022-09-01", "TV", "60", SECOND), ("4", "2022-09-02", "TV", "8", SECOND)], BRONZE)
    for _ in range(2):  # a repeated reload changes nothing
        retail.reload_sales_day(corrected, SECOND, *paths)
        assert _silver(spark, paths[1]) == [(1, "2022-09-01", "TV", 5), (2, "2022-09-01", "TV", 60), (4, "2022-09-02", "TV", 8)]
        assert spark.read.parquet(paths[2]).count() == 0 and spark.read.parquet(paths[0]).count() == 3
    retail.reload_sales_day(corrected.limit(0), SECOND, *paths)
    assert _silver(spark, paths[1]) == [(1, "2022-09-01", "TV", 5)]


def test_corrected_day_can_change_a_products_spelling(spark, scratch):
    paths = [f"{scratch}/{layer}" for layer in ("bronze", "silver", "quarantine")]
    lines = [("1", "2022-09-01", "tv", "5", FIRST), ("2", "2022-09-02", "tv", "6", SECOND)]
    retail.write_bronze_sales(spark.createDataFrame(lines, BRONZE), paths[0])
    retail.write_silver_sales(spark.read.parquet(paths[0]), *paths[1:])
    retail.reload_sales_day(spark.createDataFrame([("2", "2022-09-02", "TV", "6", SECOND)] * 2, BRONZE), SECOND, *paths)
    assert {r[2] for r in _silver(spark, paths[1])} == {"TV"}


def test_history_keeps_each_version_with_its_dates(spark):
    days = [date(2022, 8, d) for d in (1, 2, 5, 6)]
    rows = [("1", "Ann", days[0]), (" 1", "Ann", days[1]), ("1", "Anna", days[2]), ("1", "Ann", days[3]),
            ("2", "Bo", days[0]), ("2", "Bo", days[2]), ("2", None, days[2]), ("x", "No", days[1])]
    dumps = spark.createDataFrame([(i, n, None, None, None, None, d) for i, n, d in rows],
                                  "Id string, FirstName string, LastName string, Email string, RegistrationDate string, State string, dump_date date")
    got = {(r.client_id, r.first_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in retail.customer_history(dumps).collect()}
    assert got == {(1, "Ann", 1, 5), (1, "Anna", 5, 6), (1, "Ann", 6, None), (2, "Bo", 1, 2), (2, None, 5, 6)}


def test_sales_csv_keeps_text_exactly(spark, scratch):
    with open(f"{scratch}/sales.csv", "w", newline="") as file:
        file.write("CustomerId;PurchaseDate;Product;Price;file_date\n"
                   "7;;'';' 1,200 ';15.08.2022\n"
                   "'a;b';'it\\'s';'back\\\\slash';'two\r\nlines\n';01.09.2022\n"
                   "'\\\\';say \"hi\";'\\\\\\'';x;01.09.2022\n")
    got = [tuple(r) for r in retail.scan_sales_csv(spark, scratch).collect()]
    assert got == [("7", None, "", " 1,200 ", date(2022, 8, 15)), ("a;b", "it's", "back\\slash", "two\r\nlines\n", FIRST),
                   ("\\", 'say "hi"', "\\'", "x", FIRST)]


def test_each_file_loads_within_its_own_budget(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('id|name|at\n1|"x|""y""\nz"|2022-09-01 10:00:00\nbad|n|\n3||2022-13-01 10:00:00\n4|short\n')
    schema = "id bigint, name string, at timestamp_ntz"
    loads = [FileLoad("kept", f"{scratch}/a.csv", schema, 3), FileLoad("refused", f"{scratch}/a.csv", schema, 2)]
    report = load_tables(spark, loads, f"{scratch}/warehouse").collect()
    assert [tuple(r) for r in report] == [("kept", 4, 3, 1, "loaded"), ("refused", 4, 3, 0, "failed")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/warehouse/kept").collect()] == [
        (1, 'x|"y"\nz', datetime(2022, 9, 1, 10))]
    assert not os.path.exists(f"{scratch}/warehouse/refused")


def test_columns_without_any_value_are_named(spark, scratch):
    with open(f"{scratch}/dump.csv", "w") as file:
        file.write("Id,FirstName,LastName,Email,RegistrationDate,Region\n1, ,,a@b.c,2022-08-01,Ohio\n2,,,,,\n")
    assert {r[0] for r in retail.check_delivered_columns_filled(spark, scratch).collect()} == {"LastName", "State"}


def test_late_sales_count_on_their_own_day(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for day, lines in (("2022-09-01", "1,2022-09-01,TV,5\n2,2022-09-01,,6\n"), ("2022-09-02", "3,2022-09-01,tv,7\n4,2022-09-02,TV,1.50\n")):
        with open(f"{scratch}/in/sales_{day}.csv", "w") as file:
            file.write("CustomerId,PurchaseDate,Product,Price\n" + lines)
        for _ in range(2):  # a restart without new files adds nothing
            file_arrivals.daily_revenue_stream(file_arrivals.sales_file_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/state")
    got = {(str(r.purchase_date), r["items"], float(r.revenue)) for r in file_arrivals.read_daily_revenue(spark, f"{scratch}/out").collect()}
    assert got == {("2022-09-01", 2, 12.0), ("2022-09-02", 1, 1.5)}


def _flowers(spark, rows):
    return spark.createDataFrame(rows, "sample_id bigint, sepal_length double, sepal_width double, petal_length double, "
                                       "petal_width double, species string")
