"""Paged sales feed: landing fetched pages as raw JSON and converting them to
strictly typed Avro records.

A unit is one shop (``feed``) and day. Pages are read from 1 upward until the
first empty page or a missing page number; a page fetched twice counts once
(its latest fetch). A unit with a malformed page lands nothing. Page bodies
are parsed with Spark's VARIANT type, which keeps JSON value types (string
versus number) without leaving the JVM.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage, shared_folder, stored
from tidewater.sources.sinks import replace_deliveries
from tidewater.sources.small_files import avro_file, folder_without, text_file, write_partitions

UNIT = ["feed", "sale_date"]
RECORD_FIELDS = ["client", "purchase_date", "product", "price"]
# Avro record written for each converted sales record; no field is nullable.
SALES_RECORD_AVRO_SCHEMA = """{
  "type": "record", "name": "SalesRecord",
  "fields": [
    {"name": "client", "type": "string"},
    {"name": "purchase_date", "type": "string"},
    {"name": "product", "type": "string"},
    {"name": "price", "type": "int"}
  ]
}"""
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


class FeedUnitsFailed(RuntimeError):
    """Raised after landing when some units held a malformed page."""


def _elements(body: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(body), "$", "array<variant>")


def page_states(pages: DataFrame) -> DataFrame:
    """Per (feed, sale_date, page) its latest fetch (greatest fetched_at, then
    page_id) with ``valid``, a JSON array of objects, and ``empty``. Every body
    is parsed once, where it is read; only this small table goes further."""
    elems = _elements(F.col("body"))
    is_object = F.forall(elems, lambda e: F.startswith(F.schema_of_variant(e), F.lit("OBJECT")))
    judged = pages.select(*UNIT, "page", "fetched_at", "page_id",
                          F.coalesce(is_object, F.lit(False)).alias("valid"),
                          F.coalesce(F.size(elems) == 0, F.lit(False)).alias("empty"))
    latest = F.max(F.struct("fetched_at", "page_id", "valid", "empty")).alias("f")
    return stored(judged.groupBy(*UNIT, "page").agg(latest).select(*UNIT, "page", "f.page_id", "f.valid", "f.empty"),
                  "page-states")


def read_pages(pages: DataFrame) -> DataFrame:
    """The pages a reader fetches for each unit (``feed, sale_date, page, page_id``)
    with ``valid`` and ``unit_ok`` (every page read in the unit is valid).

    Reading stops before the first missing page number or the first empty page.
    Both are found with grouped minimums and an anti-join rather than a window
    over the unit, since a unit (one shop and day) grows with the feed and a
    busy day could otherwise end up in one task.
    """
    states = page_states(pages)
    present = states.select(*UNIT, "page")
    candidates = (present.select(*UNIT).distinct().withColumn("page", F.lit(1))
                  .unionByName(present.select(*UNIT, (F.col("page") + 1).alias("page"))))
    gaps = candidates.join(present, [*UNIT, "page"], "left_anti")
    empties = states.where(F.col("valid") & F.col("empty")).select(*UNIT, "page")
    stops = gaps.unionByName(empties).groupBy(*UNIT).agg(F.min("page").alias("__stop"))
    read = states.join(stops, UNIT).where((F.col("page") >= 1) & (F.col("page") < F.col("__stop")))
    units = read.groupBy(*UNIT).agg(F.min("valid").alias("unit_ok"))
    return read.join(units, UNIT).select(*UNIT, "page", "page_id", "valid", "unit_ok")


def landed_pages(pages: DataFrame, read: DataFrame | None = None) -> DataFrame:
    """Pages with their ``body``, of units whose every read page is valid.
    ``read`` is what ``read_pages`` gave for them, if it is at hand."""
    landed = (read or read_pages(pages)).where("unit_ok").select("page_id")
    return pages.join(landed, "page_id", "left_semi").select(*UNIT, "page", "page_id", "body")


def failed_units(pages: DataFrame) -> DataFrame:
    """Units that land nothing because a page read was malformed."""
    return read_pages(pages).where(~F.col("unit_ok")).select(*UNIT).distinct()


def landed_records(pages: DataFrame, read: DataFrame | None = None) -> DataFrame:
    """One row per record of the landed pages, values as text exactly as the page
    has them (a JSON string without its quotes), NULL when absent or null.

    Only Spark's JSON file reader keeps the text of numbers and nested values, so
    the pages are written as lines, each with what identifies it, and read back.
    A line break in a body can only stand between values."""
    spark = pages.sparkSession
    key = F.to_json(F.struct(*UNIT, "page"))
    line = F.concat(F.rtrim(key, F.lit("}")), F.lit(',"records":'), F.translate("body", "\r\n", "  "), F.lit("}"))
    folder = shared_folder(spark, "landed-pages")
    landed_pages(pages, read).select(line.alias("line")).write.text(folder)
    fields = ", ".join(f"{f}: string" for f in RECORD_FIELDS)
    lines = spark.read.schema(f"feed string, sale_date date, page int, records array<struct<{fields}>>").json(folder)
    return lines.select(*UNIT, "page", F.posexplode("records").alias("pos", "e")).select(
        *UNIT, "page", (F.col("pos") + 1).cast("int").alias("record_no"), *[F.col(f"e.{f}").alias(f) for f in RECORD_FIELDS])


def land_sales_pages(pages: DataFrame, raw_dir: str, read: DataFrame | None = None) -> list:
    """Write each landed page's raw JSON under ``raw_dir/sale_date=…/feed=…``,
    one line per page in page order across the folder's files. A rerun replaces only the units it lands;
    failed units keep their earlier files. Raises ``FeedUnitsFailed`` after
    writing when any unit failed, naming them. ``read`` is what ``read_pages``
    gave for the pages, if it is at hand."""
    read = read or read_pages(pages)
    # contiguous page ranges per task: a large day is written by many tasks, in page order
    out = (landed_pages(pages, read).repartitionByRange(*UNIT, "page").sortWithinPartitions(*UNIT, "page")
           .select("body", "sale_date", "feed"))
    days = [r[0] for r in read.where("unit_ok").select("sale_date").distinct().collect()]
    if folder := folder_without(pages.sparkSession, raw_dir, "sale_date", days):
        write_partitions(out, folder, ["sale_date", "feed"], text_file, "txt")
    else:
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sale_date", "feed").text(raw_dir))
    failed = read.where(~F.col("unit_ok")).select(*UNIT).distinct()
    n_failed = failed.count()
    if n_failed:
        sample = [tuple(r) for r in failed.orderBy(*UNIT).limit(20).collect()]
        raise FeedUnitsFailed(f"{n_failed} feed units had malformed pages, e.g. {sample}")
    return []


def land_what_can_be_read(pages: DataFrame, raw_dir: str, read: DataFrame) -> None:
    """Land the pages for a job that goes on with the units that landed: failed
    units are named in the log."""
    try:
        land_sales_pages(pages, raw_dir, read)
    except FeedUnitsFailed as failure:
        logging.getLogger(__name__).warning("%s", failure)


def _json_type(e: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(e, f"$.{field}", "variant"))


def _problem(e: Column) -> Column:
    """Why one record cannot become a SalesRecord, or NULL when it can: client,
    purchase_date and product must be JSON strings and price a JSON integer
    that fits 32 bits."""
    problem = F.lit(None).cast("string")
    for f in ("client", "purchase_date", "product"):
        problem = F.when(problem.isNull() & (F.coalesce(_json_type(e, f), F.lit("")) != "STRING"),
                         F.lit(f"{f} missing, null or not a string")).otherwise(problem)
    price = F.try_variant_get(e, "$.price", "bigint")
    price_ok = (F.coalesce(_json_type(e, "price"), F.lit("")) == "BIGINT") & \
        price.between(-(1 << 31), (1 << 31) - 1)
    return F.when(problem.isNull() & ~F.coalesce(price_ok, F.lit(False)),
                  F.lit("price missing or not a 32-bit integer")).otherwise(problem)


def page_outcomes(pages: DataFrame, read: DataFrame | None = None) -> DataFrame:
    """Per landed page: ``records``, ``converts`` and the first record problem (``reason``).
    A page's records sit in one array, so this needs no aggregation."""
    landed = landed_pages(pages, read)
    elems = _elements(F.col("body"))
    problems = F.filter(F.transform(elems, _problem), lambda x: x.isNotNull())
    return landed.select(*UNIT, "page", "body", F.size(elems).alias("records"), (F.size(problems) == 0).alias("converts"),
                         F.try_element_at(problems, F.lit(1)).alias("reason"))


def convertible_records(pages: DataFrame) -> DataFrame:
    """Records of pages whose every record is well typed."""
    return convertible_records_of(page_outcomes(pages))


def convertible_records_of(outcomes: DataFrame) -> DataFrame:
    good = outcomes.where(F.col("converts"))
    exploded = good.select(*UNIT, "page", F.posexplode(_elements(F.col("body"))).alias("pos", "e"))
    e = F.col("e")
    return exploded.select(
        *UNIT, "page", (F.col("pos") + 1).cast("int").alias("record_no"),
        F.try_variant_get(e, "$.client", "string").alias("client"),
        F.try_variant_get(e, "$.purchase_date", "string").alias("purchase_date"),
        F.try_variant_get(e, "$.product", "string").alias("product"),
        F.try_variant_get(e, "$.price", "int").alias("price"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    return page_outcomes(pages).where(~F.col("converts")).select(*UNIT, "page", "reason")


def feed_load_report(pages: DataFrame, read: DataFrame | None = None, outcomes: DataFrame | None = None) -> DataFrame:
    """Per shop and day the pages and records that landed and converted, and a
    status: ``failed`` (a malformed page, so nothing landed), ``partial`` (some
    pages don't convert) or ``complete``."""
    read = read or read_pages(pages)
    outcomes = outcomes or page_outcomes(pages, read)
    converted = F.coalesce(F.sum(F.when(F.col("converts"), F.col("records"))), F.lit(0))
    landed = outcomes.groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("pages_landed"), F.sum("records").alias("records_landed"),
        F.count_if(~F.col("converts")).alias("pages_rejected"), converted.alias("records_converted"))
    failed = read.where(~F.col("unit_ok")).select(*UNIT, F.lit(True).alias("failed")).distinct()
    counts = [c for c in landed.columns if c not in UNIT]
    status = (F.when(F.col("failed"), "failed").when(F.col("pages_rejected") > 0, "partial").otherwise("complete"))
    return (pages.select(*UNIT).distinct().join(landed, UNIT, "left").join(failed, UNIT, "left")
            .select(*UNIT, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], status.alias("status")))


def write_sales_avro(records: DataFrame, stg_dir: str, sale_dates: Sequence[date]) -> None:
    """One Avro file of SalesRecord per page under ``stg_dir/sale_date=…``, written
    by one job. Each of ``sale_dates`` is replaced as a whole, so nothing stays of
    a page that no longer converts."""
    page = ["sale_date", "feed", "page"]
    rows = records.repartition(*page).sortWithinPartitions(*page, "record_no").select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("client", "purchase_date", "product")],
        F.coalesce("price", F.lit(0)).alias("price"), *page)
    if folder := folder_without(records.sparkSession, stg_dir, "sale_date", sale_dates):
        write_partitions(rows, folder, page, partial(avro_file, SALES_RECORD_AVRO_SCHEMA), "avro")
        return
    replace_deliveries(rows, stg_dir, page, "sale_date", sale_dates, AVRO_FORMAT, {"avroSchema": SALES_RECORD_AVRO_SCHEMA},
                       arranged=True)


def write_outcomes(outcomes: DataFrame, stg_dir: str) -> DataFrame:
    """Write every converting page of stored ``page_outcomes`` as Avro under
    ``stg_dir`` and return the rejected pages with their reasons (feed,
    sale_date, page, reason)."""
    days = [r[0] for r in outcomes.select("sale_date").distinct().collect()]
    write_sales_avro(convertible_records_of(outcomes), stg_dir, days)
    return outcomes.where(~F.col("converts")).select(*UNIT, "page", "reason")


def convert_feed_to_avro(pages: DataFrame, stg_dir: str) -> DataFrame:
    """Convert the feed's pages under ``stg_dir`` and return the rejected ones. A
    day without a page that landed keeps what it had."""
    return write_outcomes(cut_lineage(page_outcomes(pages)), stg_dir)
