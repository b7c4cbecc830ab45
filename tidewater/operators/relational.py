"""Relational operators that are more than one Spark call: unions by column
name, conditional pivots, number and date series, column selection and
first-row deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.features import slug


def union_relations(relations: Mapping[str, DataFrame], source_column: str | None = "source_relation",
                    include: Sequence[str] | None = None, exclude: Sequence[str] | None = None,
                    column_override: Mapping[str, str] | None = None, where: str | None = None) -> DataFrame:
    """Union by column name. Columns are the union of all inputs in order of
    first appearance, typed as in the first input that has them (the others
    are cast, unreadable values becoming NULL); missing columns are NULL.
    ``source_column`` names each row's input; ``where`` filters every input."""
    if where:
        relations = {name: df.where(where) for name, df in relations.items()}
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    order: list[str] = []
    types: dict[str, str] = {}
    for df in relations.values():
        for field in df.schema.fields:
            key = field.name.lower()
            if key not in types:
                order.append(field.name)
                types[key] = field.dataType.simpleString()
    if include:
        wanted = {c.lower() for c in include}
        order = [c for c in order if c.lower() in wanted]
    if exclude:
        dropped = {c.lower() for c in exclude}
        order = [c for c in order if c.lower() not in dropped]
    for name, dtype in (column_override or {}).items():
        types[name.lower()] = dtype
    parts = []
    for rel_name, df in relations.items():
        present = {f.name.lower(): f.name for f in df.schema.fields}
        cols: list[Column] = []
        if source_column:
            cols.append(F.lit(rel_name).alias(source_column))
        for c in order:
            dtype = types[c.lower()]
            if c.lower() in present:
                src = F.col(present[c.lower()])
                own = df.schema[present[c.lower()]].dataType.simpleString()
                cols.append((src if own == dtype else src.try_cast(dtype)).alias(c))
            else:
                cols.append(F.lit(None).cast(dtype).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_by_pattern(spark: SparkSession, pattern: str, database: str | None = None,
                     exclude: Sequence[str] = (), source_column: str = "source_relation") -> DataFrame:
    """Read every catalog table whose name matches a case-insensitive LIKE
    pattern as one table, naming each row's table in lower case."""
    import fnmatch

    glob = pattern.lower().replace("%", "*").replace("_", "?")
    skip = {e.lower() for e in exclude}
    names = sorted(t.name.lower() for t in spark.catalog.listTables(database)
                   if fnmatch.fnmatchcase(t.name.lower(), glob) and t.name.lower() not in skip)
    if not names:
        raise ValueError(f"no table matches {pattern}")
    prefix = f"{database}." if database else ""
    return union_relations({n: spark.table(prefix + n) for n in names}, source_column)


def pivot_values(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, agg: str = "sum",
                 cmp: str = "=", then_value=1, else_value=0, prefix: str = "", suffix: str = "",
                 quote_names: bool = True, distinct: bool = False) -> DataFrame:
    """One conditional aggregate per listed value: ``agg(CASE WHEN col <cmp>
    value THEN then_value ELSE else_value END)``. Either value may be a column.
    ``distinct`` counts or adds each different value once. Column names are the
    values (or their slugs when ``quote_names`` is false) with prefix and suffix."""
    once = {"sum": F.sum_distinct, "count": F.count_distinct, "max": F.max, "min": F.min}
    fn = (once if distinct else {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg})[agg]
    tests = {"=": lambda v: F.col(col) == F.lit(v), "!=": lambda v: F.col(col) != F.lit(v),
             ">": lambda v: F.col(col) > F.lit(v), "<": lambda v: F.col(col) < F.lit(v),
             ">=": lambda v: F.col(col) >= F.lit(v), "<=": lambda v: F.col(col) <= F.lit(v)}
    exprs = []
    for v in values:
        name = f"{prefix}{v if quote_names else slug(v)}{suffix}"
        cell = F.when(tests[cmp](v), F.lit(then_value)).otherwise(F.lit(else_value))
        exprs.append(fn(cell).alias(name))
    return df.groupBy(*keys).agg(*exprs)


def generate_series(spark: SparkSession, n: int) -> DataFrame:
    """``generated_number`` from 1 to n."""
    if n <= 0:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).withColumnRenamed("id", "generated_number")


def date_spine(spark: SparkSession, datepart: str, start: str, end: str) -> DataFrame:
    """``date_<datepart>`` from ``start`` in steps of one part, ``end`` excluded."""
    unit = datepart.upper()
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    steps = spark.range(1).select(F.timestamp_diff(unit, F.date_trunc(datepart, lo),
                                                   F.date_trunc(datepart, hi)).alias("n")).first()["n"]
    return (spark.range(0, max(steps, 0))
            .select(F.timestamp_add(unit, F.col("id"), lo).alias(f"date_{datepart}"))
            .where(F.col(f"date_{datepart}") < hi))


def select_star(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but a case-insensitive exclusion list, optionally renamed."""
    skip = {e.lower() for e in exclude}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in skip])


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """First row per key in the given order; rows with NULL keys are kept as
    their own group. Spark plans the ``row_number() = 1`` filter as a group
    limit that runs before the shuffle."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def column_values(df: DataFrame, col: str, max_records: int | None = None,
                  where: Column | None = None) -> DataFrame:
    """Distinct values of ``col`` with their counts, most frequent first."""
    src = df.where(where) if where is not None else df
    out = (src.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc_nulls_last("value")))
    return out.limit(max_records) if max_records else out


def unpivot(df: DataFrame, exclude: Sequence[str], remove: Sequence[str] = (), cast_to: str = "string",
            field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Wide to long: ``exclude`` columns stay as identifiers, ``remove``
    columns are dropped, every other column becomes a (field_name, value) row
    with the value cast to ``cast_to``; NULL values are kept. One Expand, one
    pass over the data."""
    keep = [c for c in df.columns if c not in set(exclude) | set(remove)]
    typed = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in keep])
    return typed.unpivot(list(exclude), keep, field_name, value_name)


def blank_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Empty strings become NULL in the given (default: every string) column;
    nothing is trimmed."""
    targets = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in targets})


def describe_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, stddev, min and max per column (as text, like ``describe``)."""
    return df.describe(*(cols or []))


def summarize_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``describe`` plus approximate quartiles."""
    src = df.select(*cols) if cols else df
    return src.summary("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
