"""Loading files as they arrive in a watched folder, each exactly once.

The file source records every file it has taken in the checkpoint, so a
restarted query resumes where it stopped and a file seen again is not loaded
twice. ``availableNow`` processes whatever is present and then stops, which
suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.parsing import trimmed
from tidewater.functions.parsing import parse_date

BRONZE_SALES_TEXT = "CustomerId string, PurchaseDate string, Product string, Price string"


def sales_file_stream(spark: SparkSession, watch_dir: str, schema: str = BRONZE_SALES_TEXT,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of the CSV files in ``watch_dir`` (header line; empty
    field = NULL; spaces kept), with ``file_date`` taken from the file name."""
    reader = (spark.readStream.schema(StructType.fromDDL(schema))
              .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
              .option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(watch_dir)
    name_date = F.regexp_extract(F.col("_metadata.file_name"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return rows.withColumn("file_date", parse_date(name_date, ["iso"]))


def load_file_arrivals(stream: DataFrame, target: str, checkpoint: str,
                       partition_by: tuple[str, ...] = ()) -> None:
    """Append the stream to the Parquet table at ``target`` until the files
    present have been processed. The file sink's log makes the appends
    exactly-once across restarts."""
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(target).awaitTermination()


def silver_sales_stream(stream: DataFrame, lake: str, checkpoint: str) -> None:
    """Keep silver sales current from a stream of bronze rows.

    Each micro-batch adds its product spelling counts to a running table,
    picks each product's spelling from all rows so far, cleans the batch with
    the silver rules and appends accepted rows (partitioned by purchase_date)
    and quarantined rows. All writes of batch ``b`` go to partitions tagged
    ``batch_id=b`` and overwrite them, so a batch replayed after a failure
    replaces its own output instead of duplicating it.
    """
    from tidewater.plans.retail import accepted_rows, parse_sales, rejected_rows

    spellings_dir = f"{lake}/state/product_spellings"
    silver_dir, quarantine_dir = f"{lake}/silver/sales", f"{lake}/quarantine/sales"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = trimmed("Product")
        counts = (batch.where(t != F.lit("")).groupBy(F.lower(t).alias("__k"), t.alias("spelling"))
                  .agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id)))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(spellings_dir))
        so_far = (spark.read.parquet(spellings_dir).where(F.col("batch_id") <= batch_id)
                  .groupBy("__k", "spelling").agg(F.sum("n").alias("n")))
        best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("spelling"))).alias("b")
        spellings = so_far.groupBy("__k").agg(best).select("__k", F.col("b.spelling").alias("product_name"))
        parsed = parse_sales(batch, spellings)
        good = accepted_rows(parsed).withColumn("batch_id", F.lit(batch_id))
        bad = rejected_rows(parsed).withColumn("batch_id", F.lit(batch_id))
        for df, path, parts in ((good, silver_dir, ("purchase_date", "batch_id")),
                                (bad, quarantine_dir, ("batch_id",))):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).parquet(path))

    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def daily_revenue_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep items and revenue per purchase day current from a stream of bronze
    rows that silver would accept. The running totals are the query's state (one
    row per day), so late sales count on their own day. Each batch writes the
    days that it changed to a partition of its own, which a replay overwrites."""
    from tidewater.plans.retail import accepted_rows, typed_sales

    totals = accepted_rows(typed_sales(stream, trimmed("Product"))).groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,2)").alias("revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).repartition(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    (totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """The newest totals of each day written by :func:`daily_revenue_stream`."""
    newest = F.max(F.struct("batch_id", "items", "revenue")).alias("t")
    return spark.read.parquet(target).groupBy("purchase_date").agg(newest).select("purchase_date", "t.items", "t.revenue")


def read_silver_sales(spark: SparkSession, lake: str) -> DataFrame:
    """Silver sales written by :func:`silver_sales_stream`."""
    return spark.read.parquet(f"{lake}/silver/sales").select(
        "client_id", "purchase_date", "product_name", "price")
