"""Paged HTTP-style feeds as a Spark data source.

Each requested date is one input partition; its reader asks the user's
``fetch(date, page)`` for pages 1, 2, ... until a page is empty and yields one
row per record. Dates are fetched in parallel by the executors, and the rows
are written with a partition-scoped overwrite so a rerun replaces only the
dates it fetched. ``fetch`` must return a list of dicts (an empty list ends
the date) and raise on a failed request, so a failure fails the job instead
of truncating a date.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGED_SCHEMA = "sale_date string, page int, record_no int, record string"


class _DatePartition(InputPartition):
    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


class _PagedReader(DataSourceReader):
    def __init__(self, dates: Sequence[str], fetch: Callable[[str, int], list]):
        self.dates = list(dates)
        self.fetch = fetch

    def partitions(self):
        return [_DatePartition(d) for d in self.dates]

    def read(self, partition):
        for page in itertools.count(1):
            records = self.fetch(partition.day, page)
            if not records:
                return
            for i, rec in enumerate(records, 1):
                yield (partition.day, page, i, json.dumps(rec, ensure_ascii=False))


def paged_source(fetch: Callable[[str, int], list]) -> type[DataSource]:
    """A data source class bound to ``fetch``; register it with
    ``spark.dataSource.register`` and read with option ``dates`` (comma-separated)."""

    class PagedFeed(DataSource):
        @classmethod
        def name(cls):
            return "paged_feed"

        def schema(self):
            return PAGED_SCHEMA

        def reader(self, schema):
            dates = [d for d in self.options.get("dates", "").split(",") if d]
            return _PagedReader(dates, fetch)

    return PagedFeed


def ingest_paged_api(spark: SparkSession, dates: Sequence[str], fetch: Callable[[str, int], list],
                     raw_dir: str | None = None) -> DataFrame:
    """Fetch every page of each date and, with ``raw_dir``, replace those
    dates' raw JSON records under ``raw_dir/sale_date=...``."""
    from tidewater.session import ship_package

    ship_package(spark)
    spark.dataSource.register(paged_source(fetch))
    rows = spark.read.format("paged_feed").option("dates", ",".join(dates)).load()
    if raw_dir:
        (rows.select("record", "sale_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("sale_date").text(raw_dir))
    return rows
