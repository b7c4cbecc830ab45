"""Binary files written and read by Spark, and where vocabularies lie."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOB_END = b"\n"


def write_blobs(blobs: DataFrame, column: str, folder: str) -> None:
    """Write each row's bytes, one after the other, to one file per partition.
    ``BLOB_END`` follows each of them."""
    blobs.select(F.col(column).cast("string")).write.option("lineSep", BLOB_END.decode()).text(folder)


def read_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """``file_number int, content binary``: one row per file, numbered in the
    order of the partitions that wrote them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select(_part_number(F.col("path")).alias("file_number"), "content")


def _part_number(path: Column) -> Column:
    return F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).cast("int")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file below ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
