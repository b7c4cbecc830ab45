"""Randomised jobs: laws and allowed error rather than fixed rows."""

import math
import os

from pyspark.sql import functions as F

from table_compare import data_root
from tidewater.plans import rental, retail


def root(folder="sf0.01"):
    return os.path.join(data_root(), folder)


def test_sales_sample_fraction_is_reproducible_sub_multiset(spark):
    bronze = spark.read.parquet(os.path.join(root(), "bronze_sales.parquet"))
    a = retail.sales_sample_fraction_job(spark, root())
    b = retail.sales_sample_fraction_job(spark, root())
    n = bronze.count()
    got = a.count()
    assert abs(got - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(bronze).count() == 0


def test_rental_stratified_sample_rates(spark):
    rentals = spark.read.parquet(os.path.join(root(), "rental.parquet"))
    out = rental.rental_stratified_sample_job(spark, root())
    sizes = {r[0]: r[1] for r in rentals.groupBy("staff_id").count().collect()}
    kept = {r[0]: r[1] for r in out.groupBy("staff_id").count().collect()}
    assert set(kept) <= {1, 2}
    for staff, f in ((1, 0.5), (2, 0.1)):
        n = sizes.get(staff, 0)
        assert abs(kept.get(staff, 0) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert out.select("rental_id").distinct().count() == out.count()


def test_payment_random_split_covers_and_repeats(spark):
    a = rental.payment_random_split_job(spark, root())
    b = rental.payment_random_split_job(spark, root())
    n = a.count()
    assert a.select("payment_id").distinct().count() == n
    ones = a.where(F.col("part") == 1).count()
    assert abs(ones - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    assert a.exceptAll(b).count() == 0


def test_state_impute_random_fills_by_frequency(spark):
    customers = retail.silver_customers(spark.read.parquet(os.path.join(root(), "customer_dumps.parquet")))
    out = retail.state_impute_random_job(spark, root())
    assert out.count() == customers.count()
    assert out.where(F.col("state").isNull()).count() == 0
    missing = customers.where(F.col("state").isNull()).select("client_id")
    m = missing.count()
    observed = customers.where(F.col("state").isNotNull())
    total = observed.count()
    shares = {r[0]: r[1] / total for r in observed.groupBy("state").count().collect()}
    filled = out.join(missing, "client_id").groupBy("state").count().collect()
    for state, c in ((r[0], r[1]) for r in filled):
        s = shares[state]
        assert abs(c / m - s) <= 4 * math.sqrt(s * (1 - s) / m) + 1e-9
    kept = out.join(customers.where(F.col("state").isNotNull()).select("client_id", F.col("state").alias("s0")),
                    "client_id")
    assert kept.where(F.col("state") != F.col("s0")).count() == 0
    again = retail.state_impute_random_job(spark, root())
    assert out.exceptAll(again).count() == 0
