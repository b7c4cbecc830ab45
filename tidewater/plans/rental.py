"""Film-rental store reports.

Facts (payment, rental) are aggregated to the key of the next dimension before
each join, so a copy rented very often or a popular film becomes one row
before it meets the dimension table, and the joins only ever see
pre-aggregated rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import duration_days, full_name, safe_divide, safe_subtract
from tidewater.operators import quality as q
from tidewater.operators.features import encode_bool
from tidewater.operators.joins import salted_join
from tidewater.operators.ranking import with_group_rank
from tidewater.operators.sampling import random_split, sample_stratified
from tidewater.session import read_table
from tidewater.sources.bulk_load import FileLoad, append_rows, load_delimited_budget, load_tables
from tidewater.sources.files import scan_csv_schema
from tidewater.sources.jdbc import scan_jdbc_partitioned
from tidewater.sources.versioned import refresh_copy

MONEY = "decimal(28,2)"


# ---------------------------------------------------------------- building blocks

def payments_per_rental(payment: DataFrame) -> DataFrame:
    """(rental_id, paid, payments): exact sum and count of payments per rental."""
    return payment.groupBy("rental_id").agg(
        F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))


def rentals_per_copy(rental: DataFrame, paid: DataFrame | None = None) -> DataFrame:
    """(inventory_id, rentals[, revenue]) with revenue from ``paid`` rentals."""
    if paid is None:
        return rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    joined = rental.select("rental_id", "inventory_id").join(paid, "rental_id", "left")
    return joined.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("revenue"))


# ---------------------------------------------------------------- reports

def films_per_category(film: DataFrame) -> DataFrame:
    """Distinct films per category, largest first; no category is its own group."""
    return (film.groupBy(F.col("category").alias("film_category"))
            .agg(F.countDistinct("film_id").alias("films_count"))
            .orderBy(F.desc("films_count"), F.asc_nulls_last("film_category")))


def top_category_by_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                            film: DataFrame, k: int = 1) -> DataFrame:
    """Category with the highest payment revenue. Payments that cannot be traced
    to a categorised film count in the NULL category."""
    per_rental = payment.groupBy("rental_id").agg(F.sum("amount").alias("revenue"))
    per_copy = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id", "left")
                .groupBy("inventory_id").agg(F.sum("revenue").alias("revenue")))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
                .groupBy("film_id").agg(F.sum("revenue").alias("revenue")))
    per_category = (per_film.join(film.select("film_id", "category"), "film_id", "left")
                    .groupBy(F.col("category").alias("name"))
                    .agg(F.sum("revenue").cast(MONEY).alias("rental_revenue")))
    return (per_category.orderBy(F.desc("rental_revenue"), F.asc_nulls_last("name"))
            .limit(k))


def top_actors_by_rentals(rental: DataFrame, inventory: DataFrame, film_actor: DataFrame,
                          actor: DataFrame, k: int = 10) -> DataFrame:
    """Actors whose films were rented most, counted per actor id. Rentals that
    reach no actor count for the NULL actor."""
    per_copy = rentals_per_copy(rental)
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
                .groupBy("film_id").agg(F.sum("rentals").alias("rentals")))
    cast = film_actor.select("film_id", "actor_id").distinct()
    per_actor = (per_film.join(cast, "film_id", "left")
                 .groupBy("actor_id").agg(F.sum("rentals").cast("bigint").alias("rentals_count")))
    top = per_actor.orderBy(F.desc("rentals_count"), F.asc_nulls_last("actor_id")).limit(k)
    names = actor.select("actor_id", full_name("first_name", "last_name").alias("actor"))
    return (top.join(names, "actor_id", "left")
            .select("actor_id", F.coalesce("actor", F.lit("")).alias("actor"), "rentals_count")
            .orderBy(F.desc("rentals_count"), F.asc_nulls_last("actor_id")))


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with no copy in any store."""
    return film.join(inventory.select("film_id"), "film_id", "left_anti").select("film_id", "title")


def top_actors_in_category(film_actor: DataFrame, actor: DataFrame, film: DataFrame,
                           category: str = "Children", k: int = 3) -> DataFrame:
    """Actors appearing in the most films of one category."""
    films = film.where(F.col("category") == F.lit(category)).select("film_id")
    counts = (film_actor.join(films, "film_id", "left_semi")
              .join(actor.select("actor_id"), "actor_id", "left_semi")
              .groupBy("actor_id").agg(F.count(F.lit(1)).alias("films_count")))
    top = counts.orderBy(F.desc("films_count"), F.asc("actor_id")).limit(k)
    return (top.join(actor, "actor_id")
            .select("actor_id",
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("actor"),
                    "films_count")
            .orderBy(F.desc("films_count"), F.asc("actor_id")))


def film_revenue_ranking(film: DataFrame, inventory: DataFrame, rental: DataFrame,
                         payment: DataFrame) -> DataFrame:
    """Rentals and revenue per film, ranked by revenue inside its category
    (distributed rank, so a large category is not sorted in one task)."""
    per_copy = rentals_per_copy(rental, payments_per_rental(payment))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("rentals").alias("rentals"),
                                        F.sum("revenue").alias("revenue")))
    joined = film.select("film_id", "title", "category").join(per_film, "film_id", "left")
    joined = joined.select(
        "film_id", "title", "category",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
    ranked = with_group_rank(joined, ["category"], "revenue", "film_id", "category_rank")
    return ranked.select("film_id", "title", "category", "rentals", "revenue", "category_rank")


def store_monthly_revenue_rollup(payment: DataFrame, rental: DataFrame,
                                 inventory: DataFrame) -> DataFrame:
    """Revenue by store and month with store subtotals and a grand total.
    ``level`` tells a NULL store or month apart from a total row."""
    monthly = (payment.groupBy("rental_id",
                               F.trunc(F.col("payment_date").cast("date"), "month").alias("pay_month"))
               .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    per_copy = (monthly.join(rental.select("rental_id", "inventory_id"), "rental_id", "left")
                .groupBy("inventory_id", "pay_month")
                .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments")))
    with_store = per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
    rolled = (with_store.rollup("store_id", "pay_month")
              .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                   F.sum("payments").cast("bigint").alias("payments"),
                   F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("store_id", "pay_month", level.alias("level"), "revenue", "payments")


def rental_duration_amount_corr(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Pearson correlation and sample covariance of rental length and amount paid,
    over rentals that were returned and paid."""
    paid = payment.groupBy("rental_id").agg(F.sum("amount").cast("double").alias("paid"))
    days = rental.select("rental_id", duration_days("rental_date", "return_date").alias("days"))
    pairs = days.join(paid, "rental_id").where(F.col("days").isNotNull() & F.col("paid").isNotNull())
    agg = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                    F.corr("days", "paid").alias("c"),
                    F.covar_samp("days", "paid").alias("covariance"))
    corr = F.when(F.isnan("c"), None).otherwise(F.col("c"))
    return agg.select("pairs", corr.alias("correlation"), "covariance")


def payment_amount_quantiles(payment: DataFrame,
                             probs=(0.1, 0.25, 0.5, 0.75, 0.9),
                             rel_error: float = 0.0001) -> DataFrame:
    """Approximate quantiles of payment amounts with bounded rank error."""
    accuracy = int(round(1 / rel_error))
    arr = F.percentile_approx("amount", list(probs), accuracy)
    one = payment.agg(arr.alias("q"))
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return (one.select(F.arrays_zip(probs_col.alias("probability"), F.col("q").alias("amount")).alias("z"))
            .select(F.inline("z"))
            .select(F.col("probability").cast("double"), F.col("amount").cast("decimal(5,2)")))


def store_day_rental_grid(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals per store and day, with a zero row for each day a store had none."""
    day = F.col("rental_date").cast("date")
    bounds = rental.agg(F.struct(F.min(day).alias("lo"), F.max(day).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    stores = inventory.select("store_id").distinct()
    grid = stores.select("store_id", F.explode(F.sequence(lo, hi)).alias("day"))
    per_copy_day = rental.groupBy("inventory_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_store_day = (per_copy_day.join(inventory.select("inventory_id", "store_id"), "inventory_id")
                     .groupBy("store_id", "day").agg(F.sum("n").alias("n")))
    return (grid.join(per_store_day, ["store_id", "day"], "left")
            .select("store_id", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("rentals")))


def first_rental_per_customer(rental: DataFrame) -> DataFrame:
    """Each customer's earliest rental, ties by the smallest rental id."""
    first = F.min(F.struct("rental_date", "rental_id", "inventory_id")).alias("f")
    return (rental.groupBy("customer_id").agg(first)
            .select("customer_id", "f.rental_id", "f.rental_date", "f.inventory_id"))


def actor_full_names(actor: DataFrame) -> DataFrame:
    """Display name of each actor."""
    return actor.select("actor_id", full_name("first_name", "last_name").alias("full_name"))


# ---------------------------------------------------------------- jobs over a table folder

def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def films_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    return films_per_category(*_t(spark, root, "film"))


def top_category_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return top_category_by_revenue(*_t(spark, root, "payment", "rental", "inventory", "film"))


def top_actors_by_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    return top_actors_by_rentals(*_t(spark, root, "rental", "inventory", "film_actor", "actor"))


def films_not_in_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return films_not_in_inventory(*_t(spark, root, "film", "inventory"))


def top_actors_in_category_job(spark: SparkSession, root: str) -> DataFrame:
    return top_actors_in_category(*_t(spark, root, "film_actor", "actor", "film"))


def film_revenue_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return film_revenue_ranking(*_t(spark, root, "film", "inventory", "rental", "payment"))


def store_monthly_revenue_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return store_monthly_revenue_rollup(*_t(spark, root, "payment", "rental", "inventory"))


def rental_duration_amount_corr_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_duration_amount_corr(*_t(spark, root, "rental", "payment"))


def payment_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_amount_quantiles(*_t(spark, root, "payment"))


def store_day_rental_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return store_day_rental_grid(*_t(spark, root, "rental", "inventory"))


def first_rental_per_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return first_rental_per_customer(*_t(spark, root, "rental"))


def actor_full_names_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_full_names(*_t(spark, root, "actor"))


def rental_payment_balance(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                           payment: DataFrame) -> DataFrame:
    """Per rental: the film's rate, the amount paid, their NULL-safe
    difference and the paid-to-rate ratio.

    The copy's rate is resolved on the dimension side first (inventory with
    film), so the fact table meets a single (inventory_id, rate) table. Copies
    rented very often are found from a sample and salted, so their rentals are
    joined by many tasks.
    """
    copy_rate = inventory.select("inventory_id", "film_id").join(
        film.select("film_id", F.col("rental_rate").alias("rate")), "film_id", "left").drop("film_id")
    paid = payment.groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    rented = rental.select("rental_id", "inventory_id")
    joined = salted_join(rented, copy_rate, "inventory_id", "left").join(paid, "rental_id", "left")
    return joined.select(
        "rental_id", F.col("rate").cast("decimal(4,2)"), F.col("paid").cast(MONEY),
        safe_subtract(["paid", "rate"]).cast(MONEY).alias("balance"),
        F.when(F.col("rate") != 0, safe_divide(F.col("paid").cast("double"), F.col("rate").cast("double")))
        .alias("paid_ratio"))


def rental_late_flag_encode(rental: DataFrame, days: int = 7) -> DataFrame:
    """Late-return flag (NULL while out) and its 0/1 encoding, NULL as 0."""
    late = F.col("return_date") > F.timestamp_add("DAY", F.lit(days), F.col("rental_date"))
    flagged = rental.select("rental_id", late.alias("returned_late"))
    return encode_bool(flagged, ["returned_late"])


def late_returns_by_store_month(rental: DataFrame, inventory: DataFrame, days: int = 7) -> DataFrame:
    """Per store and month of rental_date: rentals, returned rentals, late
    returns (more than ``days`` days) and the late share of returned rentals.
    Counts are taken per copy and month first, so a copy rented very often is
    one row before the join with inventory; rentals of unknown copies form the
    NULL store."""
    month = F.trunc(F.col("rental_date").cast("date"), "month").alias("rental_month")
    late = F.col("return_date") > F.timestamp_add("DAY", F.lit(days), F.col("rental_date"))
    per_copy = rental.groupBy("inventory_id", month).agg(
        F.count(F.lit(1)).alias("rentals"), F.count("return_date").alias("returned"),
        F.count_if(late).alias("late"))
    per_store = (per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
                 .groupBy("store_id", "rental_month")
                 .agg(F.sum("rentals").cast("bigint").alias("rentals"),
                      F.sum("returned").cast("bigint").alias("returned"),
                      F.sum("late").cast("bigint").alias("late_returns")))
    return per_store.withColumn("late_share", F.try_divide(F.col("late_returns").cast("double"),
                                                           F.col("returned").cast("double")))


def store_rental_utilisation(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and calendar day (from the first to the last rental day):
    ``out_hours``, the hours its copies were rented out that day, and
    ``utilisation``, out_hours over copies times 24. A rental still out counts
    until the end of the last day; overlapping rentals of one copy each count.

    Each rental is cut into its days, summed per copy and day (so a copy rented
    very often is one row per day) and only then joined with inventory."""
    day = F.col("rental_date").cast("date")
    bounds = rental.agg(F.struct(F.min(day).alias("lo"), F.max(day).alias("hi"))).scalar()
    horizon = F.date_add(bounds.getField("hi"), 1).cast("timestamp_ntz")
    spans = rental.select(
        "inventory_id", F.col("rental_date").alias("start"),
        F.least(F.coalesce(F.col("return_date"), horizon), horizon).alias("end"))
    spans = spans.where(F.col("end") > F.col("start"))
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = spans.select("inventory_id", "start", "end",
                        F.explode(F.sequence(F.to_date("start"), last_day)).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    overlap = F.timestamp_diff("MICROSECOND", F.greatest(F.col("start"), day_start),
                               F.least(F.col("end"), day_end))
    per_copy = days.groupBy("inventory_id", "day").agg(F.sum(overlap).alias("micros"))
    copies = inventory.select("inventory_id", "store_id")
    per_store = (per_copy.join(copies, "inventory_id")
                 .groupBy("store_id", "day").agg(F.sum("micros").alias("micros")))
    stores = copies.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    grid = stores.select("store_id", "copies",
                         F.explode(F.sequence(bounds.getField("lo"), bounds.getField("hi"))).alias("day"))
    out = grid.join(per_store, ["store_id", "day"], "left")
    hours = F.coalesce(F.col("micros"), F.lit(0)).cast("double") / F.lit(3_600_000_000.0)
    return out.select("store_id", "day", hours.alias("out_hours"),
                      (hours / (F.col("copies") * F.lit(24.0))).alias("utilisation"))


def rental_stratified_sample(rental: DataFrame, fractions=None, seed: int = 3) -> DataFrame:
    """Rentals sampled at a rate per staff member; other staff are dropped."""
    return sample_stratified(rental, "staff_id", fractions or {1: 0.5, 2: 0.1}, seed, ["rental_id"])


def payment_random_split(payment: DataFrame, weights=(0.8, 0.2), seed: int = 11) -> DataFrame:
    """Each payment in part 0 or 1 with about the given weights."""
    return random_split(payment.select("payment_id"), "payment_id", list(weights), seed)


# ---------------------------------------------------------------- checks

def check_rental_overlaps(rental: DataFrame) -> DataFrame:
    """Rentals of one copy whose range is inverted or overlaps the next one.
    An open rental runs until 2100-01-01."""
    open_end = F.lit("2100-01-01 00:00:00").cast("timestamp_ntz")
    return q.check_exclusive_ranges(
        rental, lower=F.col("rental_date"), upper=F.coalesce(F.col("return_date"), open_end),
        by=["inventory_id"], tiebreak=["rental_id"], keep=["inventory_id", "rental_id"])


def check_payment_orphans(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments naming a rental that does not exist."""
    return q.check_relationships(payment, "rental_id", rental, "rental_id",
                               keep=["payment_id", "rental_id"])


def check_rental_payment_cardinality(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rental ids whose number of rentals and of payments differ."""
    return q.check_cardinality_equality(rental, "rental_id", payment, "rental_id",
                                      ("rental", "payment"), "rental_id")


def check_payment_amount_expression(payment: DataFrame) -> DataFrame:
    """Payments whose amount is negative."""
    return q.check_expression(payment, F.col("amount") >= 0, keep=["payment_id", "amount"])


def check_film_length_at_least_one(film: DataFrame) -> DataFrame:
    """Release years in which no film has a recorded length."""
    return q.check_at_least_one(film, "length", ["release_year"])


def check_store_not_constant(inventory: DataFrame) -> DataFrame:
    """Films whose every copy sits in the same store."""
    return q.check_not_constant(inventory, "store_id", ["film_id"])


def check_rental_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    return check_rental_overlaps(*_t(spark, root, "rental"))


def check_payment_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return check_payment_orphans(*_t(spark, root, "payment", "rental"))


def check_rental_payment_cardinality_job(spark: SparkSession, root: str) -> DataFrame:
    return check_rental_payment_cardinality(*_t(spark, root, "rental", "payment"))


def check_payment_amount_expression_job(spark: SparkSession, root: str) -> DataFrame:
    return check_payment_amount_expression(*_t(spark, root, "payment"))


def check_film_length_at_least_one_job(spark: SparkSession, root: str) -> DataFrame:
    return check_film_length_at_least_one(*_t(spark, root, "film"))


def check_store_not_constant_job(spark: SparkSession, root: str) -> DataFrame:
    return check_store_not_constant(*_t(spark, root, "inventory"))


def rental_late_flag_encode_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_late_flag_encode(*_t(spark, root, "rental"))


def rental_stratified_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_stratified_sample(*_t(spark, root, "rental"))


def payment_random_split_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_random_split(*_t(spark, root, "payment"))


# ---------------------------------------------------------------- rental files and databases

RENTAL_SCHEMA = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
                 "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz")


def scan_rental_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rental CSV read with the rental schema bound by position; unparsable
    cells become NULL."""
    return scan_csv_schema(spark, path, RENTAL_SCHEMA, timestamp_format="yyyy-MM-dd HH:mm:ss")


def load_rental_tab_file(spark: SparkSession, path: str, max_errors: int = 100,
                         target: str | None = None):
    """Tab-delimited rental export (timestamps MM/dd/yyyy HH:mm:ss) loaded
    within an error budget; the good rows are appended to ``target`` when
    given. Returns the load result (rows and rejected-line count)."""
    from pyspark.sql.types import StructType

    result = load_delimited_budget(spark, path, StructType.fromDDL(RENTAL_SCHEMA), sep="\t",
                                   max_errors=max_errors, timestamp_format="MM/dd/yyyy HH:mm:ss")
    if target:
        append_rows(result.rows, target)
    return result


WAREHOUSE_SCHEMAS = {
    "film": ("film_id bigint, title string, description string, release_year int, rental_rate decimal(4,2), length int, "
             "rating string, category string, last_update timestamp_ntz"),
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id int, last_update timestamp_ntz",
    "rental": RENTAL_SCHEMA,
    "payment": ("payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount decimal(5,2), "
                "payment_date timestamp_ntz"),
}
# Tables whose text may hold line breaks; the files of the others are read by many tasks.
FREE_TEXT = {"film", "actor"}
# Bad rows that a file may hold and still load.
ERROR_BUDGETS = {"film": 5, "actor": 0, "inventory": 0, "rental": 100, "payment": 5}


def refresh_rentals(source: DataFrame, copy: str) -> DataFrame:
    """Apply to the stored copy of the rentals what was added, changed or deleted
    in ``source`` since, and return it."""
    return refresh_copy(source, copy, ["rental_id"])


def load_rental_warehouse(spark: SparkSession, folder: str, warehouse: str, timeout: float = 0.0) -> DataFrame:
    """Load the store's files ``folder/<table>`` (separated by ``|``; rentals by tabs,
    with US timestamps) into typed tables and report every load."""
    loads = [FileLoad(table, f"{folder}/{table}", schema, ERROR_BUDGETS[table], line_breaks=table in FREE_TEXT)
             for table, schema in WAREHOUSE_SCHEMAS.items()]
    loads = [replace(load, sep="\t", timestamp_format="MM/dd/yyyy HH:mm:ss") if load.table == "rental" else load for load in loads]
    return load_tables(spark, loads, warehouse, timeout)


def check_customer_rental_recency(rental: DataFrame, as_of: str = "2022-09-30 12:00:00", interval: str = "1 month") -> DataFrame:
    """Customers who rented nothing for longer than ``interval``."""
    return q.check_recency_within(rental, "rental_date", as_of, interval, ["customer_id"], "latest_rental")


def check_rental_hours_continuous(rental: DataFrame) -> DataFrame:
    """Hours with rentals that don't follow the staff member's previous such hour."""
    hours = rental.select("staff_id", F.date_trunc("hour", "rental_date").cast("timestamp_ntz").alias("rental_hour")).distinct()
    gaps = q.check_sequential(hours, "rental_hour", ["staff_id"], [F.col("rental_hour").asc()], ["staff_id", "rental_hour"],
                              F.expr("interval 1 hour"))
    return gaps.withColumnRenamed("previous_rental_hour", "previous_hour")


def check_daily_revenue_reconciled(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Days whose revenue, to the dollar, differs once payments without a rental are left out."""
    def daily(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("payment_date").cast("date").alias("pay_day")).agg(
            F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("revenue"))

    known = payment.join(rental.select("rental_id"), "rental_id", "left_semi")
    diff = q.check_equality(daily(payment), daily(known), exclude=["payments"], precision={"revenue": 0})
    return diff.withColumn("revenue", F.col("revenue").cast("decimal(28,0)"))


def check_open_rentals_below_copies(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films whose open rentals are not fewer than the copies the stores hold."""
    open_rentals = rental.where(F.col("return_date").isNull()).join(inventory.select("inventory_id", "film_id"), "inventory_id")
    return q.check_fewer_rows_by(open_rentals, inventory, ["film_id"], ("open_rentals", "copies"))


def check_customer_rental_recency_job(spark: SparkSession, root: str) -> DataFrame:
    return check_customer_rental_recency(*_t(spark, root, "rental"))


def check_rental_hours_continuous_job(spark: SparkSession, root: str) -> DataFrame:
    return check_rental_hours_continuous(*_t(spark, root, "rental"))


def check_daily_revenue_reconciled_job(spark: SparkSession, root: str) -> DataFrame:
    return check_daily_revenue_reconciled(*_t(spark, root, "payment", "rental"))


def check_open_rentals_below_copies_job(spark: SparkSession, root: str) -> DataFrame:
    return check_open_rentals_below_copies(*_t(spark, root, "rental", "inventory"))


def read_rental_database(spark: SparkSession, url: str, table: str = "rental", lower: int = 1,
                         upper: int = 1000, partitions: int = 8) -> DataFrame:
    """The rental table read over JDBC in ranges of rental_id."""
    df = scan_jdbc_partitioned(spark, url, table, "rental_id", lower, upper, partitions)
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])


def read_rental_range(spark: SparkSession, url: str, table: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """All rentals of a database table, read in ranges between two ids, with
    ``outside_bounds``: rows beyond the bounds arrive too."""
    rows = read_rental_database(spark, url, table, lower, upper, partitions)
    return rows.withColumn("outside_bounds", ~F.col("rental_id").between(lower, upper))


def rental_payment_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_payment_balance(*_t(spark, root, "rental", "inventory", "film", "payment"))


def late_returns_by_store_month_job(spark: SparkSession, root: str) -> DataFrame:
    return late_returns_by_store_month(*_t(spark, root, "rental", "inventory"))


def store_rental_utilisation_job(spark: SparkSession, root: str) -> DataFrame:
    return store_rental_utilisation(*_t(spark, root, "rental", "inventory"))
