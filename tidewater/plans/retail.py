"""Retail lake: bronze, silver and gold layers for sales and customers, the
reports built on them and the checks that guard the gold write.

* bronze keeps the delivered text untouched, partitioned by arrival date;
* silver types and cleans it, sending unreadable rows to a quarantine with a
  reason, and collapses cumulative customer dumps to one current row each;
* gold fills customer gaps from user profiles.

Customer ``7`` alone buys about a tenth of everything, so every report
aggregates sales per client (and day) before joining customers: the hot client
becomes one row per day before any shuffle join sees it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import surrogate_key
from tidewater.functions.parsing import (AMOUNT, parse_date, parse_whole_number, strip_amount, trimmed,
                                         trimmed_or_null)
from tidewater.operators import quality as q
from tidewater.operators.features import impute_mode, impute_random
from tidewater.operators.relational import pivot_values, union_by_pattern, union_relations
from tidewater.operators.sampling import file_row, sample_fraction
from tidewater.session import cut_lineage, read_table, shared_folder, stored
from tidewater.sources.bulk_load import append_rows, load_delimited_fill
from tidewater.sources.catalog import register_lake_table
from tidewater.sources.files import scan_csv_dialect
from tidewater.sources.jdbc import replace_in_database, scan_jdbc, sink_jdbc_append
from tidewater.sources.paged_feed import (convertible_records, convertible_records_of, feed_load_report,
                                          land_what_can_be_read, landed_records, page_outcomes, read_pages, write_outcomes)
from tidewater.sources.sinks import replace_deliveries, replace_rows, sink_parquet, upsert_parquet

BRONZE_SALES_COLUMNS = ["CustomerId", "PurchaseDate", "Product", "Price", "file_date"]
BRONZE_CUSTOMER_COLUMNS = ["Id", "FirstName", "LastName", "Email", "RegistrationDate", "State",
                           "dump_date"]
SILVER_SALES_COLUMNS = ["client_id", "purchase_date", "product_name", "price"]
SILVER_CUSTOMER_COLUMNS = ["client_id", "first_name", "last_name", "email", "registration_date",
                           "state"]
PROFILE_COLUMNS = ["email", "full_name", "state", "birth_date", "phone_number"]
GOLD_COLUMNS = ["client_id", "first_name", "last_name", "email", "registration_date", "state",
                "birth_date", "phone_number"]

# The accepted product catalogue.
PRODUCT_CATALOGUE = ["TV", "Phone", "Laptop", "Tablet", "Headphones", "Blender", "Kettle", "Fridge"]
# Placeholder prices that must not appear in raw sales.
FORBIDDEN_PRICES = ["n/a", "free", ""]
SALES_DATE_SHAPES = ["iso", "slash_ymd", "us", "iso_time"]
REGISTRATION_DATE_SHAPES = ["iso", "slash_ymd_padded"]


# ---------------------------------------------------------------- bronze

def bronze_sales_load(raw: DataFrame) -> DataFrame:
    """Raw sales lines as delivered: text columns plus their arrival date."""
    return raw.select(*BRONZE_SALES_COLUMNS)


def write_bronze_sales(bronze: DataFrame, path: str) -> None:
    """Store bronze sales partitioned by file_date; a rerun replaces only the
    dates it carries."""
    sink_parquet(bronze.hint("rebalance", "file_date"), path, partition_by=["file_date"])


def bronze_customers_load(raw: DataFrame) -> DataFrame:
    """Daily customer dumps as delivered."""
    return raw.select(*BRONZE_CUSTOMER_COLUMNS)


def write_bronze_customers(bronze: DataFrame, path: str) -> DataFrame:
    """Store the dumps in one unpartitioned table; a rerun for a dump_date
    replaces only that dump's rows."""
    return replace_rows(bronze, path, ["dump_date"])


# ---------------------------------------------------------------- silver sales

def product_spellings(bronze: DataFrame) -> DataFrame:
    """(key, product_name): the most frequent trimmed spelling of each product
    ignoring case, ties to the smallest in code-point order."""
    t = trimmed("Product")
    counts = (bronze.where(t != F.lit(""))
              .groupBy(F.lower(t).alias("__k"), t.alias("spelling"))
              .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("spelling"))).alias("b")
    return counts.groupBy("__k").agg(best).select("__k", F.col("b.spelling").alias("product_name"))


def _missing(c: Column) -> Column:
    return c.isNull() | (trimmed(c) == F.lit(""))


def parse_sales(bronze: DataFrame, spellings: DataFrame | None = None) -> DataFrame:
    """``raw`` (the bronze columns as a struct), the typed silver columns and
    ``reason`` (NULL when the row is clean). ``spellings`` defaults to those of
    ``bronze`` itself. The typed columns are computed once and the reason
    refers to them, which keeps the generated code compact."""
    if spellings is None:
        # stored, so that its real size decides how the sales meet it: by product
        # name they would all land in a few tasks
        spellings = stored(product_spellings(bronze), "product-spellings")
    keyed = bronze.withColumn("__k", F.lower(trimmed("Product")))
    return typed_sales(keyed.join(spellings, "__k", "left"), F.col("product_name"))


def typed_sales(bronze: DataFrame, product_name: Column) -> DataFrame:
    """What ``parse_sales`` returns, with products named by ``product_name``."""
    typed = bronze.select(
        F.struct(*BRONZE_SALES_COLUMNS).alias("raw"),
        parse_whole_number(trimmed("CustomerId")).alias("client_id"),
        parse_date(trimmed("PurchaseDate"), SALES_DATE_SHAPES).alias("purchase_date"),
        F.when(~_missing(F.col("Product")), product_name).alias("product_name"),
        strip_amount(F.col("Price")).alias("__price_text"))
    price_text = F.col("__price_text")
    typed = typed.withColumn("price", F.when(price_text.rlike(AMOUNT), F.replace(price_text, F.lit(","), F.lit(""))
                                             .try_cast("decimal(18,2)")))
    raw = {c: F.col(f"raw.{c}") for c in BRONZE_SALES_COLUMNS}
    reason = (F.when(_missing(raw["CustomerId"]), "CustomerId missing")
              .when(F.col("client_id").isNull(), "CustomerId unreadable")
              .when(_missing(raw["PurchaseDate"]), "PurchaseDate missing")
              .when(F.col("purchase_date").isNull(), "PurchaseDate unreadable")
              .when(_missing(raw["Product"]), "Product missing")
              .when(price_text.isNull() | (price_text == F.lit("")), "Price missing")
              .when(F.col("price").isNull(), "Price unreadable"))
    return typed.select("raw", *SILVER_SALES_COLUMNS, reason.alias("reason"))


def _readable() -> Column:
    """True exactly when ``reason`` is NULL. Filtering on it instead of on
    ``reason`` keeps the pushed-down filter a short conjunction (Catalyst
    inlines the parsers into any filter it pushes below the projection)."""
    ok = F.lit(True)
    for c in SILVER_SALES_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return ok


def _keep(parsed: DataFrame, cond: Column, cols: Sequence[Column]) -> DataFrame:
    """Rows of ``parsed`` where ``cond`` holds, as ``cols``. A generator that
    emits zero or one row filters on the parsed values without a pushed-down
    filter evaluating the parsers a second time."""
    return parsed.select(F.inline(F.filter(F.array(F.struct(*cols)), lambda _: cond)))


def accepted_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The clean rows' silver columns, and the bronze columns to ``keep``."""
    return _keep(parsed, _readable(), [F.col(c) for c in SILVER_SALES_COLUMNS] + [F.col(f"raw.{c}").alias(c) for c in keep])


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return _keep(parsed, ~_readable(),
                 [F.col(f"raw.{c}").alias(c) for c in BRONZE_SALES_COLUMNS] + [F.col("reason")])


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Clean, typed sales; one row per readable bronze row (repeats kept)."""
    return accepted_rows(parse_sales(bronze))


def quarantined_sales(bronze: DataFrame) -> DataFrame:
    """Bronze rows that could not be read, with their text and the reason."""
    return rejected_rows(parse_sales(bronze))


def write_silver_sales(bronze: DataFrame, silver_path: str, quarantine_path: str, spellings: DataFrame | None = None,
                       deliveries: Sequence[date] | None = None) -> None:
    """Write silver sales partitioned by purchase_date and file_date, and the
    quarantine partitioned by file_date. Sales arrive up to days late, so a
    write replaces what the same deliveries (default: those in ``bronze``)
    brought, and nothing else: days can be loaded one by one, and reruns change
    nothing. Bronze is parsed once (stored reliably) and both outputs are
    written from it."""
    parsed = stored(parse_sales(bronze, spellings), "parsed-sales")
    if deliveries is None:
        deliveries = [r[0] for r in parsed.select("raw.file_date").distinct().collect()]
    replace_deliveries(accepted_rows(parsed, ["file_date"]), silver_path, ["purchase_date", "file_date"], "file_date", deliveries)
    replace_deliveries(rejected_rows(parsed), quarantine_path, ["file_date"], "file_date", deliveries)


def reload_sales_day(lines: DataFrame, day: date, bronze_path: str, silver_path: str, quarantine_path: str) -> None:
    """Replace what the sales file of ``day`` had brought to bronze, silver and
    quarantine by ``lines``, its corrected delivery. Other files' sales are
    written again only if the correction changes which spelling of a product is
    the most frequent."""
    spark = lines.sparkSession
    before = stored(product_spellings(spark.read.parquet(bronze_path)), "product-spellings")
    replace_deliveries(lines.select(*BRONZE_SALES_COLUMNS), bronze_path, ["file_date"], "file_date", [day])
    bronze = spark.read.parquet(bronze_path)
    spellings = stored(product_spellings(bronze), "product-spellings")
    if spellings.exceptAll(before).isEmpty():
        write_silver_sales(bronze.where(F.col("file_date") == F.lit(day)), silver_path, quarantine_path, spellings, [day])
    else:
        write_silver_sales(bronze, silver_path, quarantine_path, spellings)


# ---------------------------------------------------------------- silver customers and profiles

def clean_customer_rows(dumps: DataFrame) -> DataFrame:
    """Every dump row with cleaned, typed fields; rows without a numeric id dropped."""
    out = dumps.select(
        parse_whole_number(trimmed("Id")).alias("client_id"), "dump_date",
        trimmed_or_null(F.col("FirstName")).alias("first_name"),
        trimmed_or_null(F.col("LastName")).alias("last_name"),
        F.nullif(F.lower(trimmed("Email")), F.lit("")).alias("email"),
        parse_date(trimmed("RegistrationDate"), REGISTRATION_DATE_SHAPES).alias("registration_date"),
        trimmed_or_null(F.col("State")).alias("state"))
    return out.where(F.col("client_id").isNotNull())


def silver_customers(dumps: DataFrame) -> DataFrame:
    """One current row per client from the newest dump that holds it.

    An aggregate (not a window) keeps it: partial aggregation collapses a
    client's rows before the shuffle. Rows of the newest dump that still differ
    after cleaning are settled by the largest field values, NULL lowest.
    """
    fields = SILVER_CUSTOMER_COLUMNS[1:]
    latest = F.max(F.struct("dump_date", *fields)).alias("r")
    return (clean_customer_rows(dumps).groupBy("client_id").agg(latest)
            .select("client_id", *[F.col("r." + f).alias(f) for f in fields]))


def customer_history(dumps: DataFrame) -> DataFrame:
    """Every version of each client's record with the dates it was valid.

    A version is a run of successive dumps that hold the same record; a client
    missing from a dump ends it. ``valid_to`` is the first dump after the run,
    NULL while the record is current. Of several records in one dump the
    smallest counts, NULL lowest. A client has one row per dump before the
    window sees it."""
    fields = SILVER_CUSTOMER_COLUMNS[1:]
    in_order = Window.orderBy("dump_date")  # over one row per dump
    days = stored(dumps.select("dump_date").distinct().select(
        "dump_date", F.lag("dump_date").over(in_order).alias("previous_dump"),
        F.lead("dump_date").over(in_order).alias("next_dump")), "dump-days")
    records = clean_customer_rows(dumps).groupBy("client_id", "dump_date").agg(F.min(F.struct(*fields)).alias("record"))
    own = Window.partitionBy("client_id").orderBy("dump_date")
    goes_on = (F.lag("dump_date").over(own).eqNullSafe(F.col("previous_dump")) &
               F.lag("record").over(own).eqNullSafe(F.col("record")))
    versions = (records.join(days, "dump_date").withColumn("starts", F.when(goes_on, 0).otherwise(1))
                .withColumn("version", F.sum("starts").over(own)))
    return versions.groupBy("client_id", "version").agg(
        F.min("record").alias("record"), F.min("dump_date").alias("valid_from"),
        F.max_by("next_dump", "dump_date").alias("valid_to")).select(
        "client_id", *[F.col(f"record.{f}").alias(f) for f in fields], "valid_from", "valid_to")


def write_customer_history(dumps: DataFrame, path: str) -> DataFrame:
    """Rebuild the history table at ``path`` from all dumps and return it as stored."""
    customer_history(dumps).write.mode("overwrite").parquet(path)
    return dumps.sparkSession.read.parquet(path)


def silver_user_profiles(profiles: DataFrame) -> DataFrame:
    """User profiles copied unchanged with their declared types."""
    return profiles.select(F.col("email").cast("string"), F.col("full_name").cast("string"),
                           F.col("state").cast("string"), F.col("birth_date").cast("date"),
                           F.col("phone_number").cast("string"))


def enrich_user_profiles(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each silver customer once, gaps in names and state filled from the
    profile with the same email, plus the profile-only fields."""
    p = profiles.select(F.col("email").alias("__email"), "full_name",
                        F.col("state").alias("__profile_state"), "birth_date", "phone_number")
    joined = customers.join(p, F.col("email") == F.col("__email"), "left")
    space = F.instr(F.col("full_name"), " ")
    first = F.coalesce(F.col("first_name"), F.substring_index(F.col("full_name"), " ", 1))
    last = F.coalesce(F.col("last_name"),
                      F.when(space > 0, F.expr("substring(full_name, instr(full_name, ' ') + 1)")))
    return joined.select("client_id", first.alias("first_name"), last.alias("last_name"), "email",
                         "registration_date",
                         F.coalesce(F.col("state"), F.col("__profile_state")).alias("state"),
                         "birth_date", "phone_number")


# ---------------------------------------------------------------- reports

def customer_state_moves(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers whose profile names a different state than their own current
    (non-NULL) state: (client_id, email, state, profile_state)."""
    p = profiles.select(F.col("email").alias("__email"), F.col("state").alias("profile_state"))
    joined = customers.where(F.col("state").isNotNull()).join(p, F.col("email") == F.col("__email"))
    return joined.where(F.col("state") != F.col("profile_state")) \
        .select("client_id", "email", "state", "profile_state")


def age_on(born: Column, on: Column) -> Column:
    """Whole years completed from ``born`` to ``on``."""
    before_birthday = (F.month(on) < F.month(born)) | \
        ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def top_state_by_product(silver: DataFrame, gold: DataFrame, product: str = "TV",
                         ages: tuple[int, int] = (20, 30), start: str = "2022-09-01",
                         end: str = "2022-09-10") -> DataFrame:
    """State whose buyers of the given age bought the most of ``product`` in
    the date range (all bounds inclusive); ties to the smallest state."""
    sales = silver.where((F.col("product_name") == product) &
                         F.col("purchase_date").between(F.lit(start).cast("date"),
                                                        F.lit(end).cast("date")))
    per_client_day = sales.groupBy("client_id", "purchase_date").agg(F.count(F.lit(1)).alias("items"))
    people = gold.where(F.col("state").isNotNull() & F.col("birth_date").isNotNull()) \
        .select("client_id", "state", "birth_date")
    joined = per_client_day.join(people, "client_id")
    aged = joined.where(age_on(F.col("birth_date"), F.col("purchase_date")).between(*ages))
    return (aged.groupBy("state").agg(F.sum("items").cast("bigint").alias("tv_count"))
            .orderBy(F.desc("tv_count"), F.asc("state")).limit(1))


def daily_revenue_by_state(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Items, revenue and distinct buyers per day and customer state."""
    per_client_day = silver.groupBy("purchase_date", "client_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    joined = per_client_day.join(gold.select("client_id", "state"), "client_id", "left")
    return joined.groupBy("purchase_date", "state").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("buyers"))


def publish_daily_revenue(revenue: DataFrame, url: str, table: str, after: str | None = None, upto: str | None = None) -> None:
    """Append the days of ``revenue`` later than ``after`` and not later than
    ``upto`` to a database table, which the first run creates."""
    day = F.col("purchase_date")
    if after:
        revenue = revenue.where(day > F.lit(after).cast("date"))
    if upto:
        revenue = revenue.where(day <= F.lit(upto).cast("date"))
    sink_jdbc_append(revenue, url, table)


def republish_daily_revenue(revenue: DataFrame, url: str, table: str) -> None:
    """Bring a published table up to date with ``revenue``, replacing the days whose
    rows are no longer the same. Breaking off or repeating it does no harm."""
    revenue = stored(revenue, "daily-revenue")
    changed = changed_days(revenue, scan_jdbc(revenue.sparkSession, url, table))
    if not changed.isEmpty():
        replace_in_database(revenue.join(changed, "purchase_date", "left_semi"), changed, url, table)


def changed_days(revenue: DataFrame, published: DataFrame) -> DataFrame:
    """Every purchase_date whose rows differ between the two."""
    published = published.select(revenue.columns)
    differing = revenue.exceptAll(published).unionAll(published.exceptAll(revenue))
    return stored(differing.select("purchase_date").distinct(), "changed-days")


def sales_by_state_and_age(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Items, revenue and distinct buyers by the buyer's state and age at purchase;
    what isn't known of a buyer is NULL."""
    per_client_day = silver.groupBy("client_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    joined = per_client_day.join(gold.select("client_id", "state", "birth_date"), "client_id", "left")
    born, bought = F.col("birth_date"), F.col("purchase_date")
    per_buyer = joined.groupBy("state", F.when(born <= bought, age_on(born, bought)).cast("int").alias("age"), "client_id").agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    return per_buyer.groupBy("state", "age").agg(
        F.sum("items").cast("bigint").alias("items"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("buyers"))


def state_product_buyers_pivot(silver: DataFrame, gold: DataFrame, products: Sequence[str] = PRODUCT_CATALOGUE) -> DataFrame:
    """Distinct buyers per customer state with one column per product."""
    bought = silver.select("client_id", "product_name").distinct()
    return pivot_values(bought.join(gold.select("client_id", "state"), "client_id", "left"), ["state"], "product_name", products)


def check_sales_buyer_profiled(silver: DataFrame, gold: DataFrame, start: str = "2022-09-01", end: str = "2022-09-10") -> DataFrame:
    """Sales of the period whose buyer has no state or no birth date on file."""
    return q.check_relationships(
        silver, "client_id", gold, "client_id", SILVER_SALES_COLUMNS,
        where=F.col("purchase_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")),
        parent_where=F.col("state").isNotNull() & F.col("birth_date").isNotNull())


def state_product_leaders(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Best-selling product(s) in each customer state, ties kept."""
    per_client = silver.groupBy("client_id", "product_name").agg(F.count(F.lit(1)).alias("n"))
    states = gold.where(F.col("state").isNotNull()).select("client_id", "state")
    per_state = (per_client.join(states, "client_id")
                 .groupBy("state", "product_name").agg(F.sum("n").cast("bigint").alias("items")))
    top = Window.partitionBy("state")
    return (per_state.withColumn("__max", F.max("items").over(top))
            .where(F.col("items") == F.col("__max")).drop("__max"))


def daily_product_pivot(silver: DataFrame, products: Sequence[str] = PRODUCT_CATALOGUE) -> DataFrame:
    """Rows per day with one count column per listed product (0 when none)."""
    return silver.groupBy("purchase_date").agg(
        *[F.count_if(F.col("product_name") == F.lit(p)).cast("bigint").alias(p) for p in products])


def price_width_buckets(silver: DataFrame, low: int = 0, high: int = 3000, buckets: int = 10) -> DataFrame:
    """Sales per equal-width price bucket, with underflow 0 and overflow n + 1."""
    width = Decimal(high - low) / Decimal(buckets)
    price = F.col("price")
    bucket = (F.when(price < F.lit(low), 0)
              .when(price >= F.lit(high), buckets + 1)
              .otherwise(F.floor((price - F.lit(low)) / F.lit(width)) + 1)).cast("int")
    return silver.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,2)").alias("revenue"))


def sales_surrogate_keys(silver: DataFrame) -> DataFrame:
    """Deterministic MD5 key of each sale's business columns."""
    key = surrogate_key([F.col("client_id"), F.date_format("purchase_date", "yyyy-MM-dd"),
                         F.col("product_name"), F.col("price").cast("string")], nulls_as_empty=True)
    return silver.select(key.alias("sale_key"), *SILVER_SALES_COLUMNS)


def silver_sales_profile(silver: DataFrame) -> DataFrame:
    """Rows, distinct clients and the mean, lowest and highest price."""
    return silver.agg(F.count(F.lit(1)).alias("rows"),
                      F.countDistinct("client_id").alias("clients"),
                      F.avg(F.col("price").cast("double")).alias("avg_price"),
                      F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def approx_daily_distinct_buyers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buying clients per day."""
    return silver.groupBy("purchase_date").agg(
        F.approx_count_distinct("client_id", rsd).cast("bigint").alias("buyers"))


def product_value_counts(bronze: DataFrame) -> DataFrame:
    """Distinct raw product values by row count, most frequent first."""
    return (bronze.groupBy(F.col("Product").alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("value")))


def product_rare_encode(bronze: DataFrame, cutoff: float = 0.05) -> DataFrame:
    """Raw product values rarer than ``cutoff`` of all rows become 'Other'.

    At most 1 / cutoff values can reach the cutoff, so the frequent list that
    is broadcast has a size bound set by the parameter, not by the data.
    """
    total = bronze.agg(F.count(F.lit(1))).scalar()
    counts = bronze.where(F.col("Product").isNotNull()).groupBy("Product").agg(
        F.count(F.lit(1)).alias("__n"))
    share_ok = F.col("__n").cast("decimal(38,0)") >= F.lit(Decimal(str(cutoff))) * total
    frequent = counts.where(share_ok).select(F.col("Product").alias("__frequent"))
    joined = bronze.join(F.broadcast(frequent), F.col("Product") == F.col("__frequent"), "left")
    encoded = (F.when(F.col("Product").isNull(), None)
               .when(F.col("__frequent").isNotNull(), F.col("Product"))
               .otherwise(F.lit("Other")))
    return joined.select(*BRONZE_SALES_COLUMNS, encoded.alias("product_encoded"))


def customer_dump_changes(dumps: DataFrame) -> DataFrame:
    """Rows each dump adds or changes against the previous dump (multiset difference)."""
    fields = BRONZE_CUSTOMER_COLUMNS[:-1]
    counts = dumps.groupBy("dump_date", *fields).agg(F.count(F.lit(1)).alias("n"))
    days = dumps.select("dump_date").distinct()
    nxt = days.withColumn("next_date", F.lead("dump_date").over(Window.orderBy("dump_date")))
    prev_counts = (counts.join(nxt, "dump_date")
                   .select(F.col("next_date").alias("__d"), *[F.col(f).alias("__" + f) for f in fields],
                           F.col("n").alias("__n"))
                   .where(F.col("__d").isNotNull()))
    first_day = days.agg(F.min("dump_date")).scalar()
    later = counts.where(F.col("dump_date") > first_day)
    cond = [F.col("dump_date") == F.col("__d")] + [F.col(f).eqNullSafe(F.col("__" + f)) for f in fields]
    left = later.join(prev_counts, cond, "left")
    remaining = F.col("n") - F.coalesce(F.col("__n"), F.lit(0))
    return (left.where(remaining > 0)
            .select("dump_date", *fields, F.explode(F.sequence(F.lit(1), remaining)).alias("__copy"))
            .drop("__copy"))


def unchanged_customer_rows(dumps: DataFrame) -> DataFrame:
    """Distinct rows present unchanged in both the first and the last dump."""
    fields = BRONZE_CUSTOMER_COLUMNS[:-1]
    first_day = dumps.agg(F.min("dump_date")).scalar()
    last_day = dumps.agg(F.max("dump_date")).scalar()
    first = dumps.where(F.col("dump_date") == first_day).select(*fields)
    last = dumps.where(F.col("dump_date") == last_day).select(*fields)
    return first.intersect(last)


def state_impute_mode(customers: DataFrame) -> DataFrame:
    """Missing states filled with the most frequent state (ties to the smallest)."""
    return impute_mode(customers, "state")


def state_impute_random(customers: DataFrame, seed: int = 0) -> DataFrame:
    """Missing states filled with observed states in proportion to their
    frequency, chosen by a seeded hash of the client id."""
    return impute_random(customers, "state", "client_id", seed=seed).select(*SILVER_CUSTOMER_COLUMNS)


def sales_sample_fraction(bronze: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A tenth of the raw sales rows; ``bronze`` must be read straight from its files."""
    return sample_fraction(bronze, fraction, seed, file_row()).select(*BRONZE_SALES_COLUMNS)


# ---------------------------------------------------------------- checks

def check_product_accepted_values(silver: DataFrame) -> DataFrame:
    return q.check_accepted_values(silver, "product_name", PRODUCT_CATALOGUE)


def check_price_not_accepted_values(bronze: DataFrame) -> DataFrame:
    return q.check_not_accepted_values(bronze, "Price", FORBIDDEN_PRICES)


def check_sales_recency(silver: DataFrame, as_of: str = "2022-10-01", days: int = 3) -> DataFrame:
    return q.check_recency(silver, "purchase_date", as_of, days, ["product_name"])


def check_bronze_silver_rowcount(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    a = bronze.groupBy(F.col("file_date").alias("day")).agg(F.count(F.lit(1)).alias("bronze_count"))
    b = silver.groupBy(F.col("purchase_date").alias("day")).agg(F.count(F.lit(1)).alias("silver_count"))
    return q.check_equal_rowcount(a, b, ["day"], ("bronze_count", "silver_count"))


def check_customers_fewer_rows(customers: DataFrame, dumps: DataFrame) -> DataFrame:
    return q.check_fewer_rows(customers, dumps)


def check_customer_email_not_null(customers: DataFrame) -> DataFrame:
    return q.check_not_null(customers, "email", keep=["client_id"])


def check_dump_key_unique(dumps: DataFrame) -> DataFrame:
    return q.check_unique(dumps, ["Id", "dump_date"])


def check_state_not_null_proportion(dumps: DataFrame, at_least: float = 0.9) -> DataFrame:
    return q.check_not_null_proportion(dumps, "State", at_least, 1.0, by=["dump_date"])


def check_first_name_not_empty(dumps: DataFrame) -> DataFrame:
    return q.check_not_empty_string(dumps, "FirstName", keep=["Id", "dump_date", "FirstName"])


def check_delivered_columns_filled(spark: SparkSession, path: str) -> DataFrame:
    """Columns of the delivered customer dump files (CSV with one header) without
    a single value, as when the supplier renames one."""
    expected = BRONZE_CUSTOMER_COLUMNS[:-1]
    if not spark.read.text(path).inputFiles():
        return q.check_columns_filled(spark.createDataFrame([], "dump_date date"), expected)
    return q.check_columns_filled(spark.read.options(header=True, escape='"').csv(path), expected)


def check_gold_matches_silver(gold: DataFrame, customers: DataFrame) -> DataFrame:
    return q.check_equality(gold, customers, ["client_id", "email", "registration_date"])


def check_page_sequence(pages: DataFrame) -> DataFrame:
    order = [F.col("page").asc(), F.col("fetched_at").asc(), F.col("page_id").asc()]
    return q.check_sequential(pages, "page", ["feed", "sale_date"], order,
                              keep=["page_id", "feed", "sale_date", "page"])


def retail_checks(silver: DataFrame, customers: DataFrame | None, dumps: DataFrame) -> dict[str, DataFrame]:
    """The checks that must pass before the gold table is written; without
    ``customers``, those that don't need them."""
    on_customers = {} if customers is None else {
        "check_customers_fewer_rows": check_customers_fewer_rows(customers, dumps),
        "check_customer_email_not_null": check_customer_email_not_null(customers),
    }
    return {
        "check_product_accepted_values": check_product_accepted_values(silver),
        "check_sales_recency": check_sales_recency(silver),
        "check_dump_key_unique": check_dump_key_unique(dumps),
        "check_state_not_null_proportion": check_state_not_null_proportion(dumps),
        **on_customers,
    }


def sales_quality_gate(silver: DataFrame, customers: DataFrame, dumps: DataFrame) -> DataFrame:
    """One row per retail check with its failure count and status."""
    return q.quality_gate(retail_checks(silver, customers, dumps))


def counted_customers(customers: DataFrame) -> tuple[DataFrame, Observation]:
    """Silver customers that count their rows, and those without an email, while
    they are written."""
    return q.count_while_written(customers, {"rows": F.lit(True), "check_customer_email_not_null": F.col("email").isNull()})


def gate_after_load(silver: DataFrame, counts: Mapping[str, int], dumps: DataFrame) -> DataFrame:
    """The gate of ``sales_quality_gate``, with what ``counted_customers`` has
    counted in place of further scans of the customers."""
    checks = retail_checks(silver, None, dumps)
    return q.quality_gate(checks, {"check_customer_email_not_null": counts["check_customer_email_not_null"],
                                   "check_customers_fewer_rows": int(counts["rows"] >= dumps.count())})


# ---------------------------------------------------------------- the pipeline

def run_retail_pipeline(spark: SparkSession, tables: str, lake: str) -> DataFrame:
    """Bronze → silver → checks → gold under ``lake``. The gate's rows are kept
    with the run in ``lake/quality_gate``; gold is written only when every
    check passes. Returns the gate."""
    bronze_in = read_table(spark, tables, "bronze_sales")
    dumps_in = read_table(spark, tables, "customer_dumps")
    profiles_in = read_table(spark, tables, "user_profiles")
    write_bronze_sales(bronze_sales_load(bronze_in), f"{lake}/bronze/sales")
    write_bronze_customers(bronze_customers_load(dumps_in), f"{lake}/bronze/customers")
    bronze = spark.read.parquet(f"{lake}/bronze/sales")
    dumps = spark.read.parquet(f"{lake}/bronze/customers")
    write_silver_sales(bronze, f"{lake}/silver/sales", f"{lake}/quarantine/sales")
    customers, counted = counted_customers(silver_customers(dumps))
    customers.write.mode("overwrite").parquet(f"{lake}/silver/customers")
    silver_user_profiles(profiles_in).write.mode("overwrite").parquet(f"{lake}/silver/user_profiles")
    gate = gate_after_load(spark.read.parquet(f"{lake}/silver/sales").select(*SILVER_SALES_COLUMNS), counted.get, dumps)
    gate.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(f"{lake}/quality_gate")
    q.enforce_gate(gate)
    gold = enrich_user_profiles(spark.read.parquet(f"{lake}/silver/customers"),
                                spark.read.parquet(f"{lake}/silver/user_profiles"))
    upsert_parquet(gold, f"{lake}/gold/user_profiles_enriched", ["client_id"])
    return gate


# ---------------------------------------------------------------- jobs over a table folder

def _bronze(spark: SparkSession, root: str) -> DataFrame:
    # parsing every line is the heavy part of the retail jobs
    return read_table(spark, root, "bronze_sales", spread_out=True)


def _dumps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_dumps")


_SILVER: dict[tuple, DataFrame] = {}


def silver_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales, one folder per purchase date. The first report that needs
    them writes them; later ones read them, until bronze changes."""
    newest = read_table(spark, root, "bronze_sales").agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
    written = (spark.sparkContext.applicationId, root, *newest)
    if written not in _SILVER:
        silver, folder = silver_sales(_bronze(spark, root)), shared_folder(spark, "silver-by-day")
        sink_parquet(silver.hint("rebalance", "purchase_date"), folder, ["purchase_date"])
        _SILVER[written] = spark.read.schema(silver.schema).parquet(folder).select(*SILVER_SALES_COLUMNS)
    return _SILVER[written]


def gold_profiles(spark: SparkSession, root: str) -> DataFrame:
    return enrich_user_profiles(silver_customers(_dumps(spark, root)),
                                silver_user_profiles(read_table(spark, root, "user_profiles")))


def bronze_sales_load_job(spark, root):
    """Write the bronze layer and return it as stored."""
    folder = shared_folder(spark, "bronze-sales")
    write_bronze_sales(bronze_sales_load(_bronze(spark, root)), folder)
    return spark.read.parquet(folder).select(*BRONZE_SALES_COLUMNS)


def bronze_customers_load_job(spark, root):
    return write_bronze_customers(bronze_customers_load(_dumps(spark, root)), shared_folder(spark, "bronze-customers"))


def silver_sales_job(spark, root):
    """Write silver sales and the quarantine; return the former as stored."""
    folder = shared_folder(spark, "silver-sales")
    write_silver_sales(_bronze(spark, root), f"{folder}/sales", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/sales").select(*SILVER_SALES_COLUMNS)


def silver_customers_job(spark, root):
    return stored(silver_customers(_dumps(spark, root)), "silver-customers")


def customer_history_job(spark, root):
    return write_customer_history(_dumps(spark, root), shared_folder(spark, "customer-history"))


def silver_user_profiles_job(spark, root):
    return stored(silver_user_profiles(read_table(spark, root, "user_profiles")), "silver-profiles")


def gold_user_profiles_enriched_job(spark, root):
    """Bring the gold table up to date and return it as stored."""
    return upsert_parquet(gold_profiles(spark, root), shared_folder(spark, "gold-profiles"), ["client_id"])


def top_state_by_product_job(spark, root):
    return top_state_by_product(silver_by_day(spark, root), gold_profiles(spark, root))


def daily_revenue_by_state_job(spark, root):
    return daily_revenue_by_state(silver_by_day(spark, root), gold_profiles(spark, root))


def state_product_leaders_job(spark, root):
    return state_product_leaders(silver_by_day(spark, root), gold_profiles(spark, root))


def daily_product_pivot_job(spark, root):
    return daily_product_pivot(silver_by_day(spark, root))


def price_width_buckets_job(spark, root):
    return price_width_buckets(silver_by_day(spark, root))


def sales_surrogate_keys_job(spark, root):
    return sales_surrogate_keys(silver_by_day(spark, root))


def silver_sales_profile_job(spark, root):
    return silver_sales_profile(silver_by_day(spark, root))


def approx_daily_distinct_buyers_job(spark, root):
    return approx_daily_distinct_buyers(silver_by_day(spark, root))


def product_value_counts_job(spark, root):
    return product_value_counts(_bronze(spark, root))


def product_rare_encode_job(spark, root):
    return product_rare_encode(_bronze(spark, root))


def customer_dump_changes_job(spark, root):
    return customer_dump_changes(_dumps(spark, root))


def unchanged_customer_rows_job(spark, root):
    return unchanged_customer_rows(_dumps(spark, root))


def check_product_accepted_values_job(spark, root):
    return check_product_accepted_values(silver_by_day(spark, root))


def check_price_not_accepted_values_job(spark, root):
    return check_price_not_accepted_values(_bronze(spark, root))


def check_sales_recency_job(spark, root):
    return check_sales_recency(silver_by_day(spark, root))


def check_bronze_silver_rowcount_job(spark, root):
    bronze = _bronze(spark, root)
    return check_bronze_silver_rowcount(bronze, silver_sales(bronze))


def check_customers_fewer_rows_job(spark, root):
    dumps = _dumps(spark, root)
    return check_customers_fewer_rows(silver_customers(dumps), dumps)


def check_customer_email_not_null_job(spark, root):
    return check_customer_email_not_null(silver_customers(_dumps(spark, root)))


def check_dump_key_unique_job(spark, root):
    return check_dump_key_unique(_dumps(spark, root))


def check_state_not_null_proportion_job(spark, root):
    return check_state_not_null_proportion(_dumps(spark, root))


def check_first_name_not_empty_job(spark, root):
    return check_first_name_not_empty(_dumps(spark, root))


def check_gold_matches_silver_job(spark, root):
    return check_gold_matches_silver(gold_profiles(spark, root), silver_customers(_dumps(spark, root)))


def check_page_sequence_job(spark, root):
    return check_page_sequence(read_table(spark, root, "sales_pages", spread_out=True))


def sales_quality_gate_job(spark, root):
    """Run the checks, keep the gate's rows and return them as stored."""
    dumps = _dumps(spark, root)
    silver = cut_lineage(silver_sales(_bronze(spark, root)))
    customers, counted = counted_customers(silver_customers(dumps))
    stored(customers, "silver-customers")
    return stored(gate_after_load(silver, counted.get, dumps), "sales-gate")


def state_impute_mode_job(spark, root):
    return state_impute_mode(silver_customers(_dumps(spark, root)))


def state_impute_random_job(spark, root):
    return state_impute_random(silver_customers(_dumps(spark, root)))


def sales_sample_fraction_job(spark, root):
    return sales_sample_fraction(read_table(spark, root, "bronze_sales"))


# ---------------------------------------------------------------- the paged sales feed

def feed_records(pages: DataFrame) -> DataFrame:
    """Records of the feed's pages that convert to typed sales records."""
    return convertible_records(pages)


def high_value_sales_union(silver: DataFrame, feed: DataFrame, least: int = 1000) -> DataFrame:
    """Sales from ``least`` dollars on of both sources, with each row's source."""
    return union_relations({"silver_sales": silver, "feed_sales": feed}, where=f"price >= {least}")


def unified_sales_union(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """Silver sales and typed feed records in one table, by column name."""
    return union_relations({"silver_sales": silver, "feed_sales": feed})


def sales_api_ingest_job(spark, root):
    """Land the raw pages of every unit that can be read and return their records."""
    pages = read_table(spark, root, "sales_pages", spread_out=True)
    read = stored(read_pages(pages), "read-pages")
    land_what_can_be_read(pages, shared_folder(spark, "raw-sales"), read)
    return landed_records(pages, read)


def sales_json_to_avro_job(spark, root):
    """Write the converting pages as Avro and a report of the rejected ones; return
    the records that were written."""
    outcomes = stored(page_outcomes(read_table(spark, root, "sales_pages", spread_out=True)), "page-outcomes")
    stored(write_outcomes(outcomes, shared_folder(spark, "sales-avro")), "rejected-pages")
    return convertible_records_of(outcomes)


def unified_sales_union_job(spark, root):
    return unified_sales_union(silver_by_day(spark, root), feed_records(read_table(spark, root, "sales_pages", spread_out=True)))


# ---------------------------------------------------------------- files and folders

CUSTOMER_DUMP_FILE_SCHEMA = ("Id string, dump_date date, FirstName string, LastName string, Email string, "
                             "RegistrationDate string, State string")


def load_customer_dump_file(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """A pipe-delimited customer dump (header line, short lines padded with
    NULL) as typed bronze customer rows, appended to ``target`` when given.
    A line with too many fields rejects the load before anything is written."""
    from pyspark.sql.types import StructType

    rows = load_delimited_fill(spark, path, StructType.fromDDL(CUSTOMER_DUMP_FILE_SCHEMA), sep="|")
    rows = rows.select(*BRONZE_CUSTOMER_COLUMNS)
    if target:
        append_rows(rows, target)
    return rows


def scan_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw sales from CSV files with semicolons, apostrophes as quotes, backslash
    escapes and DD.MM.YYYY dates. An empty field is NULL, a quoted empty one is
    empty text; quoted fields may hold line breaks."""
    return scan_csv_dialect(spark, path, sep=";", quote="'", escape="\\", date_format="dd.MM.yyyy",
                            schema=", ".join(f"{c} string" for c in BRONZE_SALES_COLUMNS[:-1]) + ", file_date date",
                            line_breaks=True, keep_empty_text=True)


def register_silver_sales_lake(spark: SparkSession, path: str, name: str = "silver_sales_lake") -> DataFrame:
    """The silver sales folder as a table, partitions discovered and newer
    columns merged."""
    df = register_lake_table(spark, path, name, ["purchase_date"])
    return df.select("client_id", "product_name", "price", "channel", "purchase_date")


def daily_shard_union(spark: SparkSession, pattern: str = "bronze_sales_2022%") -> DataFrame:
    """Every daily bronze shard table matching ``pattern`` as one table."""
    return union_by_pattern(spark, pattern).select("source_relation", "CustomerId", "PurchaseDate",
                                                   "Product", "Price")


def outlet_feed_load_report_job(spark, root):
    """Land and convert the outlets' pages; return what landed, converted and
    failed of each outlet's days."""
    pages = read_table(spark, root, "outlet_pages", spread_out=True)
    read = stored(read_pages(pages), "read-pages")
    land_what_can_be_read(pages, shared_folder(spark, "raw-outlets"), read)
    outcomes = stored(page_outcomes(pages, read), "page-outcomes")
    write_outcomes(outcomes, shared_folder(spark, "outlet-avro"))
    return stored(feed_load_report(pages, read, outcomes), "outlet-load-report")


def high_value_sales_union_job(spark, root):
    return high_value_sales_union(silver_by_day(spark, root), feed_records(read_table(spark, root, "sales_pages", spread_out=True)))


def sales_by_state_and_age_job(spark, root):
    return sales_by_state_and_age(silver_by_day(spark, root), gold_profiles(spark, root))


def state_product_buyers_pivot_job(spark, root):
    return state_product_buyers_pivot(silver_by_day(spark, root), gold_profiles(spark, root))


def check_sales_buyer_profiled_job(spark, root):
    return check_sales_buyer_profiled(silver_by_day(spark, root), gold_profiles(spark, root))


def sales_quarantine_job(spark, root):
    """Bronze sales lines that silver rejects, with the first reason found."""
    return quarantined_sales(_bronze(spark, root))


def customer_state_moves_job(spark, root):
    return customer_state_moves(silver_customers(_dumps(spark, root)),
                                silver_user_profiles(read_table(spark, root, "user_profiles")))
