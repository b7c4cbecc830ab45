"""File scans: CSV, JSON, Parquet and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_csv_infer(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line and inferred column types (an extra pass over
    the data; prefer a declared schema for large inputs)."""
    return spark.read.options(header=True, inferSchema=True).csv(path)


def scan_csv_schema(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
                    timestamp_format: str | None = None, date_format: str | None = None) -> DataFrame:
    """CSV read with a declared schema bound by column position. The header
    line is skipped whatever its names; an unparsable cell becomes NULL and the
    rest of its line is kept."""
    reader = spark.read.schema(schema).options(header=header, mode="PERMISSIVE",
                                               enforceSchema=True)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format) \
            .option("timestampFormat", timestamp_format)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def scan_csv_dialect(spark: SparkSession, path: str, sep: str = ",", quote: str = '"',
                     escape: str = "\\", date_format: str | None = None,
                     header: bool = True, schema: StructType | str | None = None, line_breaks: bool = False,
                     keep_empty_text: bool = False) -> DataFrame:
    """CSV with an explicit dialect. With ``line_breaks`` quoted fields may hold
    some; a file is then one task. ``keep_empty_text`` reads a quoted empty field
    as empty text instead of NULL."""
    reader = spark.read.options(header=header, sep=sep, quote=quote, escape=escape)
    if line_breaks:
        reader = reader.options(multiLine=True, lineSep="\n")
    if keep_empty_text:
        reader = reader.option("nullValue", "\0")  # what stands for an unquoted empty field
    if date_format:
        reader = reader.option("dateFormat", date_format)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Whole-file JSON documents; a top-level array gives one row per element.
    A file is one task, so parallelism comes from the number of files."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_nested(spark: SparkSession, glob: str, schema: StructType | str,
                     records_field: str | None = None) -> DataFrame:
    """Many whole-file JSON documents read with a declared nested schema.
    With ``records_field`` each document holds a list of records under that
    key and the result has one row per record. Empty files add nothing."""
    docs = spark.read.schema(schema).option("multiLine", True).json(glob)
    if records_field is None:
        return docs
    return docs.select(F.explode(records_field).alias("r")).select("r.*")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line; LF, CR LF and CR end a line."""
    return spark.read.text(path)
