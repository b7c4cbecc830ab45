"""Food statistics: nested food records flattened to one row per food and
nutrient, enriched, and summarised in five nutrient reports.

Per-nutrient statistics are grouped aggregates joined back on the nutrient
name rather than windows over it: nearly every food reports Energy, so a
window partitioned by nutrient would put that whole nutrient in one task.
Top-k reports filter on a rank, which Spark turns into a per-task group limit
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import level, year_of
from tidewater.session import cut_lineage, read_table, shared_folder, stored
from tidewater.sources.files import scan_json_nested
from tidewater.sources.sinks import sink_csv_reports

FOOD_FIELDS = ["fdcId", "description", "dataType", "foodCategory", "publishedDate"]


def flatten_nutrients(foods: DataFrame) -> DataFrame:
    """One row per element of foodNutrients; empty or NULL lists give no row."""
    return (foods.select(*FOOD_FIELDS, F.explode("foodNutrients").alias("n"))
            .select(*FOOD_FIELDS, F.col("n.nutrientName").alias("nutrientName"),
                    F.col("n.value").alias("nutrientValue"),
                    F.col("n.unitName").alias("nutrientUnit")))


def nutrient_rows(foods: DataFrame) -> DataFrame:
    """Flattened rows with their publicationYear: all that the reports need."""
    return flatten_nutrients(foods).withColumn("publicationYear", year_of("publishedDate"))


def food_facts(foods: DataFrame) -> DataFrame:
    """Flattened rows plus publicationYear, nutrientLevel and the value
    normalised to [0, 1] within its nutrient. The nutrients' extremes are stored
    first, so that their real size decides how the rows meet them: nearly every
    food has Energy, and a shuffle by name would put those rows together."""
    rows = nutrient_rows(foods)
    stats = stored(rows.groupBy(F.col("nutrientName").alias("__name")).agg(
        F.min("nutrientValue").alias("__lo"), F.max("nutrientValue").alias("__hi")), "nutrient-extremes")
    joined = rows.join(stats, F.col("nutrientName").eqNullSafe(F.col("__name")), "left")
    spread = F.col("__hi") - F.col("__lo")
    normalised = (F.when(spread.isNull() | (spread == 0), F.lit(0.0))
                  .otherwise((F.col("nutrientValue") - F.col("__lo")) / spread))
    return joined.select(*FOOD_FIELDS, "nutrientName", "nutrientValue", "nutrientUnit",
                         "publicationYear",
                         level("nutrientValue").alias("nutrientLevel"),
                         normalised.alias("normalizedNutrientValue"))


def nutrient_average(facts: DataFrame) -> DataFrame:
    return facts.groupBy("nutrientName", "nutrientUnit").agg(
        F.avg("nutrientValue").alias("avgNutrientValue"))


def nutrient_median(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Observed value near the median (rank error at most 1 / accuracy of n)."""
    return facts.groupBy("nutrientName", "nutrientUnit").agg(
        F.percentile_approx("nutrientValue", 0.5, accuracy).alias("medianNutrientValue"))


def nutrient_food_count(facts: DataFrame) -> DataFrame:
    return facts.groupBy("nutrientName").agg(F.countDistinct("fdcId").alias("uniqueFoodItemCount"))


def nutrient_category_total(facts: DataFrame) -> DataFrame:
    return facts.groupBy("foodCategory", "nutrientName").agg(
        F.sum("nutrientValue").alias("totalNutrientValue"))


def food_items_per_year(facts: DataFrame) -> DataFrame:
    """Food-and-nutrient rows per publication year."""
    return facts.groupBy("publicationYear").agg(F.count(F.lit(1)).alias("foodItemCount"))


def food_category_top_nutrient_foods(facts: DataFrame, k: int = 3) -> DataFrame:
    """Foods with the k highest values of each nutrient per category, ties kept."""
    rows = facts.where(F.col("nutrientValue").isNotNull())
    w = Window.partitionBy("foodCategory", "nutrientName").orderBy(F.desc("nutrientValue"))
    return (rows.withColumn("value_rank", F.rank().over(w)).where(F.col("value_rank") <= k)
            .select("foodCategory", "nutrientName", "fdcId", "description", "nutrientValue",
                    F.col("value_rank").cast("int")))


def nutrient_value_levels_top2(facts: DataFrame, nutrient: str = "Energy", n: int = 2) -> DataFrame:
    """Foods holding the n highest distinct values of a nutrient per data type."""
    rows = facts.where((F.col("nutrientName") == nutrient) & F.col("nutrientValue").isNotNull())
    w = Window.partitionBy("dataType").orderBy(F.desc("nutrientValue"))
    return (rows.withColumn("value_level", F.dense_rank().over(w)).where(F.col("value_level") <= n)
            .select("dataType", "fdcId", "nutrientValue", F.col("value_level").cast("int")))


def nutrient_reports(facts: DataFrame) -> dict[str, DataFrame]:
    return {
        "nutrient_average": nutrient_average(facts),
        "nutrient_median": nutrient_median(facts),
        "nutrient_food_count": nutrient_food_count(facts),
        "nutrient_category_total": nutrient_category_total(facts),
        "food_items_per_year": food_items_per_year(facts),
    }


def run_food_statistics(foods: DataFrame, report_dir: str) -> DataFrame:
    """Flatten and enrich the foods, write the five reports as CSV folders with
    a header (replacing earlier ones) and return the enriched rows.

    The enriched rows feed five aggregations, so they are stored once in the
    checkpoint folder instead of being recomputed per report.
    """
    facts = cut_lineage(food_facts(foods))
    sink_csv_reports(nutrient_reports(facts), report_dir)
    return facts


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return nutrient_rows(read_table(spark, root, "food_records"))


def food_statistics_job(spark, root):
    """Enriched food-and-nutrient rows, after writing the five nutrient reports."""
    return run_food_statistics(read_table(spark, root, "food_records"), shared_folder(spark, "food-reports"))


def nutrient_average_job(spark, root):
    return nutrient_average(_rows(spark, root))


def nutrient_median_job(spark, root):
    return nutrient_median(_rows(spark, root))


def nutrient_food_count_job(spark, root):
    return nutrient_food_count(_rows(spark, root))


def nutrient_category_total_job(spark, root):
    return nutrient_category_total(_rows(spark, root))


def food_items_per_year_job(spark, root):
    return food_items_per_year(_rows(spark, root))


def food_category_top_nutrient_foods_job(spark, root):
    return food_category_top_nutrient_foods(_rows(spark, root))


def nutrient_value_levels_top2_job(spark, root):
    return nutrient_value_levels_top2(_rows(spark, root))


FOOD_DOCUMENT_SCHEMA = ("foods array<struct<fdcId: bigint, description: string, dataType: string, "
                        "foodCategory: string, publishedDate: string, foodNutrients: array<struct<"
                        "nutrientName: string, value: double, unitName: string>>>>")


def scan_food_documents(spark: SparkSession, glob: str) -> DataFrame:
    """Food records from whole-file JSON documents ``{"foods": [...]}`` read
    with the declared nested schema."""
    return scan_json_nested(spark, glob, FOOD_DOCUMENT_SCHEMA, records_field="foods")
