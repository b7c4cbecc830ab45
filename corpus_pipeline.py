"""Turn raw documents into packed training sequences.

Each stage is a function of (spark, documents, tables_dir). It works on all
documents that the stage before it kept and returns those that it keeps, with
the columns of ``documents``; the last one returns the packed pieces instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_dedup import copy_groups
from tidewater.llm.language_id import UNDETERMINED, held_out, language_of, learn_languages
from tidewater.llm.packing import pack_documents
from tidewater.llm.simhash import near_copy_groups
from tidewater.session import read_table, ship_package, stored


# Holds a row's place among the copies of its text while copies are dropped.
PLACE = "__place"


def _placed(documents: DataFrame, *before: Column) -> DataFrame:
    """The documents with their ``PLACE``: what comes ``before``, then the
    smallest ``doc_id`` (null last), then a key of the row itself, since ids may
    repeat or lack. They are stored, so that every later read sees the same keys."""
    order = [*before, F.col("doc_id").isNull(), F.col("doc_id")]
    place = F.struct(*(part.alias(f"by{i}") for i, part in enumerate(order)), F.monotonically_increasing_id().alias("row"))
    return stored(documents.withColumn(PLACE, place), "placed-documents")


def _texts(placed: DataFrame) -> DataFrame:
    """The texts under their rows' keys."""
    return placed.select(F.col(PLACE)["row"].alias("doc_id"), "text")


def _first_of_each(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents without those rows of ``groups`` (``row, copies_of``) that
    aren't the first of their group. The rows to drop are stored first, so that
    their real size decides how the documents meet them."""
    places = placed.select(F.col(PLACE)["row"].alias("row"), PLACE)
    members = stored(groups.join(places, "row"), "copies")
    first = members.groupBy("copies_of").agg(F.min(PLACE)["row"].alias("row"))
    dropped = stored(members.join(first, "row", "left_anti").select("row"), "dropped-rows")
    return placed.join(dropped, placed[PLACE]["row"] == dropped["row"], "left_anti").drop(PLACE)


def known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that can be told: those without text or
    without a single letter go. Where no labelled document is there to learn
    from, the others stay."""
    ship_package(spark)
    filters = learn_languages(documents.where(~held_out()))
    language = language_of(F.col("text"), filters, spark)
    return documents.where(~language["lang_pred"].eqNullSafe(UNDETERMINED))


def without_exact_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text: of those equal but for white space the longest."""
    ship_package(spark)
    placed = _placed(documents, -F.coalesce(F.char_length("text"), F.lit(0)))
    copies = copy_groups(_texts(placed)).where("group_size > 1")
    return _first_of_each(placed, copies.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("copies_of")))


def without_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies."""
    ship_package(spark)
    placed = _placed(documents)
    copies = near_copy_groups(_texts(placed))
    return _first_of_each(placed, copies.select(F.col("doc_id").alias("row"), F.col("component_id").alias("copies_of")))


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's pieces lie in the training sequences."""
    ship_package(spark)
    return pack_documents(documents)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the stored result of the one before."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name)
    return documents
