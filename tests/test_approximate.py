"""Approximate reports stay within their stated error bounds."""

import math
import os
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from table_compare import data_root
from tidewater.plans import food, retail


def _root():
    return os.path.join(data_root(), "sf0.01")


def _rank_ok(sorted_values, value, p, tolerance):
    n = len(sorted_values)
    lo, hi = bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)
    assert hi >= lo, "value must be observed"
    target = math.ceil(p * n)
    distance = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
    assert distance <= tolerance * n + 1e-9


def test_daily_distinct_buyers_within_five_percent(spark):
    silver = retail.silver_sales_job(spark, _root())
    exact = {r[0]: r[1] for r in silver.groupBy("purchase_date").agg(F.countDistinct("client_id")).collect()}
    approx = {r[0]: r[1] for r in retail.approx_daily_distinct_buyers_job(spark, _root()).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.05 * n, 1 if n < 20 else 0)


def test_nutrient_median_is_observed_and_central(spark):
    facts = food.food_statistics_job(spark, _root())
    groups = {}
    for r in facts.where(F.col("nutrientValue").isNotNull()).select("nutrientName", "nutrientUnit", "nutrientValue").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    out = {(r[0], r[1]): r[2] for r in food.nutrient_median_job(spark, _root()).collect()}
    for key, values in groups.items():
        _rank_ok(sorted(values), out[key], 0.5, 0.0001)
