"""NULL, empty, constant and tied inputs, and plan shape."""

import os

import pytest

from table_compare import data_root
from tidewater.functions import columns as c
from tidewater.operators import quality as q
from tidewater.plans import rental, retail


def test_empty_silver_profile(spark):
    empty = spark.createDataFrame([], "client_id bigint, purchase_date date, product_name string, price decimal(18,2)")
    row = retail.silver_sales_profile(empty).first()
    assert (row["rows"], row["clients"], row["avg_price"], row["min_price"], row["max_price"]) == (0, 0, None, None, None)


def test_full_name_skips_null_parts(spark):
    df = spark.createDataFrame([("A", None), (None, "B"), (None, None), ("A", "B")], "f string, l string")
    assert [r[0] for r in df.select(c.full_name("f", "l")).collect()] == ["A", "B", "", "A B"]


def test_url_parameter_is_anchored(spark):
    df = spark.createDataFrame([("x.com/?xutm_source=a&utm_source=b",), ("x.com/?myutm_source=a",)], "url string")
    assert [r[0] for r in df.select(c.url_parameter("url", "utm_source")).collect()] == ["b", None]


def test_missing_group_counts_zero(spark):
    a = spark.createDataFrame([("x", 2), ("y", 1)], "k string, left_count bigint")
    b = spark.createDataFrame([("x", 2)], "k string, right_count bigint")
    out = q.check_equal_rowcount(a, b, ["k"])
    assert [tuple(r) for r in out.collect()] == [("y", 1, 0, 1)]


def test_fewer_rows_check(spark):
    small, big = spark.range(2), spark.range(3)
    assert q.check_fewer_rows(small, big).count() == 0
    assert q.check_fewer_rows(big, big).first()[0] == 1
    assert q.check_fewer_rows(big, small).first()[0] == 1


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.split("\n")
    return [lines[i + 1] for i, line in enumerate(lines) if "SinglePartition" in line and i + 1 < len(lines)]


@pytest.mark.parametrize("job", [rental.check_rental_overlaps_job,
                                 rental.film_revenue_ranking_job, retail.state_impute_random_job,
                                 retail.check_page_sequence_job])
def test_no_table_meets_in_one_task(spark, job):
    root = os.path.join(data_root(), "odd")
    df = job(spark, root)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for child in _single_partition_inputs(plan):
        # only per-partition counts or edge rows (keyed by __part) and global aggregates
        # after partial aggregation may meet in one task
        assert "__part" in child or "keys=[]" in child or "partial_" in child, child


def test_spread_only_repartitions_under_split_sources(spark):
    from tidewater.session import spread

    one = spark.range(0, 100, numPartitions=1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(0, 100, numPartitions=6)
    assert spread(many, 4) is many
