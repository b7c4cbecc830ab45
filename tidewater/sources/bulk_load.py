"""Bulk loads of delimited text into typed tables.

Lines are read as text and split on the delimiter, so short lines (trailing
fields cut off) are told apart from lines with too many fields, and every
field is parsed with a NULL-returning parser: a bad field marks its line bad
instead of failing the job. Loads validate before they write, so a rejected
load leaves the target untouched.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from tidewater.session import cut_lineage
from tidewater.sources.sinks import path_exists


class LoadRejected(RuntimeError):
    """Raised when a load breaks its rules; nothing has been written."""


def _fields(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """The fields ``f`` of every line but each file's first, its header."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"))
    # one number per file; lines are numbered in order within a block
    headers = [r[0] for r in lines.where("start = 0").groupBy("file").agg(F.min("line")).select("min(line)").collect()]
    return lines.where(~F.col("line").isin(headers)).select(F.split("value", re.escape(sep), -1).alias("f"))


def _parse(text: Column, dtype: DataType, timestamp_format: str | None,
           date_format: str | None) -> tuple[Column, Column]:
    """(value, ok) for one field; empty text is NULL and ok."""
    empty = text.isNull() | (text == F.lit(""))
    if isinstance(dtype, StringType):
        value = text
    elif isinstance(dtype, (LongType, IntegerType)):
        value = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(dtype.simpleString()))
    elif isinstance(dtype, DoubleType):
        value = text.try_cast("double")
    elif isinstance(dtype, DateType):
        value = F.try_to_date(text, date_format or "yyyy-MM-dd")
    elif isinstance(dtype, TimestampNTZType):
        fmt = timestamp_format or "yyyy-MM-dd HH:mm:ss"
        valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
        value = F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))
    else:
        value = text.try_cast(dtype.simpleString())
    return F.when(~empty, value), empty | value.isNotNull()


@dataclass
class LoadResult:
    rows: DataFrame
    rejected: int


def load_delimited_fill(spark: SparkSession, path: str, file_schema: StructType, sep: str = "|",
                        date_format: str | None = None, timestamp_format: str | None = None) -> DataFrame:
    """Typed rows of a delimited file with one header line. Missing trailing
    fields and empty fields are NULL. A line with more fields than the schema, or
    with a value that its type can't hold, rejects the whole load
    (``LoadRejected``)."""
    width = len(file_schema.fields)
    parsed = _parsed_lines(spark, path, sep, file_schema, F.size("f") <= width, timestamp_format, date_format)
    bad = parsed.where(~F.col("__good")).count()
    if bad:
        raise LoadRejected(f"{path}: {bad} lines have more than {width} fields or an unreadable value")
    return parsed.drop("__good")


def _parsed_lines(spark: SparkSession, path: str, sep: str, file_schema: StructType, complete: Column,
                  timestamp_format: str | None, date_format: str | None) -> DataFrame:
    """Typed fields of every data line, and ``__good``: the line is ``complete``
    and all its non-empty fields could be read."""
    texts = [F.try_element_at(F.col("f"), F.lit(i + 1)) for i in range(len(file_schema.fields))]
    return _typed(_fields(spark, path, sep), texts, file_schema, complete, timestamp_format, date_format)


def _typed(rows: DataFrame, texts: Sequence[Column], file_schema: StructType, complete: Column,
           timestamp_format: str | None, date_format: str | None) -> DataFrame:
    cols, good = [], complete
    for text, field in zip(texts, file_schema.fields):
        value, ok = _parse(text, field.dataType, timestamp_format, date_format)
        cols.append(value.alias(field.name))
        good = good & F.coalesce(ok, F.lit(False))
    return cut_lineage(rows.select(*cols, good.alias("__good")))


@dataclass(frozen=True)
class FileLoad:
    """One delimited file with a header, and the table that it is loaded into."""

    table: str
    path: str
    schema: str
    max_errors: int = 0
    sep: str = "|"
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss"
    # Whether quoted fields may hold line breaks. Such a file is read by one task.
    line_breaks: bool = True


LOAD_REPORT = "table_name string, data_rows bigint, bad_rows bigint, loaded_rows bigint, status string"


def await_files(spark: SparkSession, paths: Sequence[str], timeout: float, every: float = 10.0) -> None:
    """Return once all ``paths`` exist; ``TimeoutError`` after ``timeout`` seconds."""
    until = time.monotonic() + timeout
    while missing := [path for path in paths if not path_exists(spark, path)]:
        if time.monotonic() >= until:
            raise TimeoutError(f"not delivered: {', '.join(missing)}")
        time.sleep(every)


def load_tables(spark: SparkSession, loads: Sequence[FileLoad], warehouse: str, timeout: float = 0.0) -> DataFrame:
    """Append the good rows of each file to its table under ``warehouse``, once
    all files have arrived, and report every load (``LOAD_REPORT``).

    Fields may be quoted with ``"`` (doubled inside), separators and line breaks
    in them included. A row is bad if its field count is wrong or a non-empty
    field can't be read. A file with more than ``max_errors`` of them fails: its
    table stays as it was, and the other files still load."""
    await_files(spark, [load.path for load in loads], timeout)
    report = []
    for load in loads:
        schema = StructType.fromDDL(load.schema)
        rows = spark.read.schema(StructType([StructField(name, StringType()) for name in [*schema.names, "__broken"]])).options(
            header=True, sep=load.sep, escape='"', multiLine=load.line_breaks, columnNameOfCorruptRecord="__broken").csv(load.path)
        parsed = _typed(rows, [F.col(name) for name in schema.names], schema, F.col("__broken").isNull(),
                        load.timestamp_format, None)
        total, bad = parsed.agg(F.count(F.lit(1)), F.count_if(~F.col("__good"))).first()
        loaded = bad <= load.max_errors
        if loaded:
            append_rows(parsed.where("__good").drop("__good"), f"{warehouse.rstrip('/')}/{load.table}")
        report.append((load.table, total, bad, total - bad if loaded else 0, "loaded" if loaded else "failed"))
    return spark.createDataFrame(report, LOAD_REPORT)


def load_delimited_budget(spark: SparkSession, path: str, file_schema: StructType, sep: str = "\t",
                          max_errors: int = 100, timestamp_format: str | None = None,
                          date_format: str | None = None) -> LoadResult:
    """Typed good lines of a delimited file with one header line. A line is bad
    when a non-empty field fails its type or format, or its field count is
    wrong. Up to ``max_errors`` bad lines are skipped and counted; more reject
    the load (``LoadRejected``)."""
    parsed = _parsed_lines(spark, path, sep, file_schema, F.size("f") == len(file_schema.fields),
                           timestamp_format, date_format)
    rejected = parsed.where(~F.col("__good")).count()
    if rejected > max_errors:
        raise LoadRejected(f"{path}: {rejected} bad lines exceed the budget of {max_errors}")
    return LoadResult(parsed.where(F.col("__good")).drop("__good"), rejected)


def load_csv_table(spark: SparkSession, path: str, schema: StructType | str, target: str | None = None,
                   id_col: str = "id") -> DataFrame:
    """Typed CSV rows (header line, empty field = NULL) with a generated
    unique 64-bit ``id`` (unique, not dense). With ``target`` the Parquet
    table there is dropped and recreated."""
    rows = spark.read.schema(schema).options(header=True, mode="PERMISSIVE").csv(path)
    out = rows.select(F.monotonically_increasing_id().alias(id_col), *rows.columns)
    if target:
        out.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)
    return out


def append_rows(df: DataFrame, target: str) -> None:
    df.write.mode("append").parquet(target)
