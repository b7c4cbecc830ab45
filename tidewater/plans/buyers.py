"""What customers bought: a list of buyers to notify, features for modelling and
trailing 30-day profiles.

Sales are reduced to one row per customer and product, or per day, before
anything is joined, so a customer with a tenth of all sales weighs no more than
any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.features import encode_one_hot
from tidewater.plans.retail import age_on, gold_profiles, silver_by_day
from tidewater.session import shared_folder, stored
from tidewater.sources.catalog import save_bucketed
from tidewater.sources.sinks import replace_deliveries

# Sketch sizes: distinct buyers within about 1 % (2^14 registers), price ranks
# within about 0.3 %.
BUYER_SKETCH_LOG2 = 14
PRICE_SKETCH_K = 1000


# ---------------------------------------------------------------- purchases by customer

def purchases_by_product(silver: DataFrame) -> DataFrame:
    """Items, money spent, highest price and last purchase of every customer and product."""
    return silver.groupBy("client_id", "product_name").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,2)").alias("spent"),
        F.max("price").alias("max_price"), F.max("purchase_date").alias("last_purchase"))


def save_buyer_tables(silver: DataFrame, gold: DataFrame, folder: str, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Purchases by product and gold customers as catalog tables bucketed by
    client_id, for reports that join the two."""
    return (save_bucketed(purchases_by_product(silver), f"{prefix}_purchases", f"{folder}/purchases", "client_id"),
            save_bucketed(gold, f"{prefix}_customers", f"{folder}/customers", "client_id"))


def _per_buyer(purchases: DataFrame) -> DataFrame:
    """One row per customer with sales; the favourite is the product bought most
    often, ties to the smallest name."""
    favourite = F.min(F.struct((-F.col("items")).alias("fewest"), "product_name")).getField("product_name")
    return purchases.groupBy("client_id").agg(
        F.sum("items").alias("items"), F.sum("spent").cast("decimal(28,2)").alias("spent"),
        F.max("last_purchase").alias("last_purchase"), favourite.alias("favourite_product"))


def buyer_notification_list(purchases: DataFrame, gold: DataFrame) -> DataFrame:
    """Every customer with a purchase, a full name and an email, and what they bought."""
    reachable = gold.where("first_name <> '' AND last_name <> '' AND email <> ''")
    return reachable.join(_per_buyer(purchases), "client_id").select(
        "client_id", F.concat_ws(" ", "first_name", "last_name").alias("full_name"), "email", "phone_number", "state",
        "items", "spent", "last_purchase", "favourite_product")


def buyer_feature_table(purchases: DataFrame, gold: DataFrame, as_of: str = "2022-09-30", costly: int = 1000) -> DataFrame:
    """Numeric features of every customer, with or without purchases. Products that
    sold for at least ``costly`` dollars get a 0/1 column as favourite; an unknown
    age becomes the median of the known ones."""
    born, day = F.col("birth_date"), F.lit(as_of).cast("date")
    rows = gold.join(_per_buyer(purchases), "client_id", "left").select(
        "client_id", F.when(born <= day, age_on(born, day)).cast("double").alias("age"),
        F.coalesce("items", F.lit(0).cast("bigint")).alias("items"),
        F.coalesce("spent", F.lit(0).cast("decimal(28,2)")).alias("spent"), "favourite_product")
    rows = stored(rows, "buyer-features")
    spent = F.col("spent").cast("double")
    # ages have few distinct values, which is all that an exact percentile keeps
    median, mean, spread = rows.agg(F.percentile("age", F.lit(0.5)), F.avg(spent), F.stddev_samp(spent)).first()
    features = rows.select(
        "client_id", F.coalesce("age", F.lit(median).cast("double")).alias("age"), "items", "spent",
        F.when(spent > 0, F.log10(spent)).alias("spent_logged"),
        (F.lit(None).cast("double") if not spread else (spent - F.lit(mean)) / F.lit(spread)).alias("spent_standardized"),
        "favourite_product")
    products = purchases.select(F.col("product_name").alias("favourite_product"), "max_price")
    encoded = encode_one_hot(features, "favourite_product", fit_on=products, where=F.col("max_price") >= costly)
    *named, unknown = encoded.columns[len(features.columns):]
    return encoded.select(*features.columns, *sorted(named), unknown)


# ---------------------------------------------------------------- trailing profiles

def daily_summaries(silver: DataFrame) -> DataFrame:
    """One row per purchase day that can be combined with other days': exact totals,
    a sketch of the distinct buyers and one of the prices in cents."""
    return silver.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.hll_sketch_agg("client_id", F.lit(BUYER_SKETCH_LOG2)).alias("buyers"),
        F.kll_sketch_agg_bigint((F.col("price") * 100).cast("bigint"), F.lit(PRICE_SKETCH_K)).alias("prices"))


def summarise_days(silver: DataFrame, path: str, days: Sequence[date]) -> DataFrame:
    """Bring the stored summaries of the purchase ``days`` up to date and return all
    that are stored. Sales of other days are not read, so a new day costs that day
    and a late sale the day it belongs to."""
    fresh = daily_summaries(silver.where(F.col("purchase_date").isin(list(days))))
    replace_deliveries(fresh, path, ["purchase_date"], "purchase_date", days)
    return silver.sparkSession.read.schema(fresh.schema).parquet(path)


def trailing_sales_profile(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every day with sales, those of the ``days`` days up to it, from the daily
    summaries alone."""
    reached = F.explode(F.sequence("purchase_date", F.date_add("purchase_date", days - 1)))
    combined = summaries.withColumn("day", reached).groupBy("day").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("prices"), F.lit(0.5)).alias("cents"))
    selling = summaries.select(F.col("purchase_date").alias("day"))
    return combined.join(selling, "day", "left_semi").select(
        F.col("day").alias("purchase_date"), "items", "revenue", "min_price", "max_price", "buyers",
        (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("median_price"))


# ---------------------------------------------------------------- jobs over a table folder

def _buyer_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return save_buyer_tables(silver_by_day(spark, root), gold_profiles(spark, root), shared_folder(spark, "buyer-tables"),
                             f"buyers_{uuid.uuid4().hex[:8]}")


def buyer_notification_list_job(spark, root):
    """Rebuild the list and return it as stored."""
    return stored(buyer_notification_list(*_buyer_tables(spark, root)), "buyer-notifications")


def buyer_feature_table_job(spark, root):
    return buyer_feature_table(*_buyer_tables(spark, root))


def sales_trailing_30_days_job(spark, root):
    silver, folder = silver_by_day(spark, root), shared_folder(spark, "daily-summaries")
    days = [row[0] for row in silver.select("purchase_date").distinct().collect()]
    return trailing_sales_profile(summarise_days(silver, folder, days))
