"""Data-quality checks. Each returns its violations as a DataFrame; an empty
result is a pass. ``quality_gate`` counts the violations of many checks in one
job and ``enforce_gate`` stops a pipeline when any check failed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import with_neighbour


class QualityGateFailed(RuntimeError):
    """Raised when a gate holds a failing check."""


def check_accepted_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True,
                         keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside [lo, hi] (or (lo, hi))."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < F.lit(lo)) if inclusive else (c <= F.lit(lo)))
    if hi is not None:
        bad = bad | ((c > F.lit(hi)) if inclusive else (c >= F.lit(hi)))
    out = df.where(c.isNotNull() & bad)
    return out.select(*keep) if keep else out


def check_at_least_one(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups of ``by`` in which no row has a non-NULL ``col``. Without groups, one
    row naming the column if the whole table has no value in it."""
    if not by:
        return df.agg(F.count(col).alias("__n")).where(F.col("__n") == 0).select(F.lit(col).alias("column_name"))
    return (df.groupBy(*by).agg(F.count(col).alias("__n"))
            .where(F.col("__n") == 0).select(*by))


def check_cardinality_equality(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                               names: tuple[str, str], key: str) -> DataFrame:
    """(side, value, n) pairs whose per-value row count is found on one side only."""
    a = left.where(F.col(left_col).isNotNull()).groupBy(F.col(left_col).alias(key)).agg(
        F.count(F.lit(1)).alias("n"))
    b = right.where(F.col(right_col).isNotNull()).groupBy(F.col(right_col).alias(key)).agg(
        F.count(F.lit(1)).alias("n"))
    only_a = a.join(b, [key, "n"], "left_anti").select(F.lit(names[0]).alias("side"), key, "n")
    only_b = b.join(a, [key, "n"], "left_anti").select(F.lit(names[1]).alias("side"), key, "n")
    return only_a.unionByName(only_b)


def count_by(df: DataFrame, key_exprs: Mapping[str, Column], name: str) -> DataFrame:
    return df.groupBy(*[e.alias(k) for k, e in key_exprs.items()]).agg(
        F.count(F.lit(1)).alias(name))


def check_equal_rowcount(left: DataFrame, right: DataFrame, keys: Sequence[str],
                         names: tuple[str, str] = ("left_count", "right_count")) -> DataFrame:
    """Groups whose row counts differ; a group missing on one side counts 0 there.
    Inputs are already grouped counts with columns ``keys`` and ``names``."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "full")
    cols = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    a = F.coalesce(left[names[0]], F.lit(0)).cast("bigint")
    b = F.coalesce(right[names[1]], F.lit(0)).cast("bigint")
    return (joined.select(*cols, a.alias(names[0]), b.alias(names[1]))
            .withColumn("diff_count", F.col(names[0]) - F.col(names[1]))
            .where(F.col("diff_count") != 0))


def check_fewer_rows_by(df: DataFrame, than: DataFrame, by: Sequence[str],
                        names: tuple[str, str] = ("rows", "other_rows")) -> DataFrame:
    """Groups of ``than`` in which ``df`` does not have strictly fewer rows, with
    both counts and ``row_count_delta``: the excess, or 1 when they are equal."""
    counts = than.groupBy(*by).agg(F.count(F.lit(1)).alias(names[1])).join(
        df.groupBy(*by).agg(F.count(F.lit(1)).alias(names[0])), list(by))
    delta = F.col(names[0]) - F.col(names[1])
    return counts.where(delta >= 0).select(*by, *names, F.greatest(delta, F.lit(1)).alias("row_count_delta"))


def check_fewer_rows(df: DataFrame, than: DataFrame) -> DataFrame:
    """One row (row_count_delta) unless ``df`` has strictly fewer rows than ``than``:
    the excess, or 1 when the counts are equal."""
    a = df.agg(F.count(F.lit(1))).scalar()
    b = than.agg(F.count(F.lit(1))).scalar()
    delta = (a - b).alias("d")
    return (df.sparkSession.range(1).select(delta).where(F.col("d") >= 0)
            .select(F.when(F.col("d") == 0, F.lit(1)).otherwise(F.col("d"))
                    .cast("bigint").alias("row_count_delta")))


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    """Number of the hash bucket, of ``buckets``, that a row belongs to by ``key``."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def differing_buckets(a: DataFrame, b: DataFrame, key: Sequence[str], columns: Sequence[str], buckets: int) -> list[int]:
    """Key buckets in which the rows of ``a`` and ``b`` differ. Each side is reduced
    to a row count and an order-independent checksum per bucket. Hashes skip
    NULLs, so the places of the NULLs are hashed too."""
    row = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(20,0)")

    def sums(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(bucket_of(key, buckets).alias("bucket")).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(name))

    both = sums(a, "a").join(sums(b, "b"), "bucket", "full")
    return [r.bucket for r in both.where(~F.col("a").eqNullSafe(F.col("b"))).select("bucket").collect()]  # at most ``buckets``


def check_equality(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None,
                   labels: tuple[str, str] = ("a_minus_b", "b_minus_a"), exclude: Sequence[str] = (),
                   precision: Mapping[str, int] | None = None, key: Sequence[str] = (), buckets: int = 256) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` and of ``b`` not in ``a`` (NULL equals
    NULL). Compares either ``columns`` or all of ``a`` but those in ``exclude``,
    numbers in ``precision`` after rounding half away from zero. With a ``key``
    among the compared columns, checksums per key bucket are compared first, and
    then only the rows of buckets that differ: best for stored tables that are
    nearly equal."""
    if columns and exclude:
        raise ValueError("give columns or exclude, not both")
    columns = [c for c in columns or a.columns if c not in exclude]
    compared = [F.round(c, precision[c]).alias(c) if c in (precision or {}) else F.col(c) for c in columns]
    aa, bb = a.select(*compared), b.select(*compared)
    if key:
        differs = bucket_of(key, buckets).isin(differing_buckets(aa, bb, key, columns, buckets))
        aa, bb = aa.where(differs), bb.where(differs)
    return (aa.subtract(bb).select(F.lit(labels[0]).alias("which_diff"), *columns)
            .unionByName(bb.subtract(aa).select(F.lit(labels[1]).alias("which_diff"), *columns)))


def check_expression(df: DataFrame, condition: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``condition`` is false; a NULL result passes."""
    out = df.where(~condition)
    return out.select(*keep) if keep else out


def check_exclusive_ranges(df: DataFrame, lower: Column, upper: Column, by: Sequence[str],
                           tiebreak: Sequence[str], keep: Sequence[str],
                           gaps: str = "allowed", zero_length: bool = True) -> DataFrame:
    """Ranges that are inverted or clash with the next range of their group.

    With ``gaps='allowed'`` a range may end at or before the next lower bound,
    ``'not_allowed'`` requires it to end exactly there and ``'required'``
    strictly before it. The next range is found without putting a whole group
    in one task (see ``with_neighbour``).
    """
    ranged = df.withColumn("lower_bound", lower).withColumn("upper_bound", upper)
    order = [F.col("lower_bound").asc_nulls_first(), F.col("upper_bound").asc_nulls_first()] + \
            [F.col(t).asc_nulls_first() for t in tiebreak]
    nxt = with_neighbour(ranged, by, order, ["lower_bound"], prefix="next_", direction="next")
    lo, up, nlo = F.col("lower_bound"), F.col("upper_bound"), F.col("next_lower_bound")
    inverted = (lo > up) if zero_length else (lo >= up)
    if gaps == "allowed":
        clash = up > nlo
    elif gaps == "not_allowed":
        clash = up != nlo
    elif gaps == "required":
        clash = up >= nlo
    else:
        raise ValueError("gaps must be allowed, not_allowed or required")
    clash = nlo.isNotNull() & clash
    violation = (F.when(lo.isNull() | up.isNull(), F.lit("null_bound"))
                 .when(inverted, F.lit("inverted"))
                 .when(clash, F.lit("overlap")))
    return (nxt.withColumn("violation", violation).where(F.col("violation").isNotNull())
            .select(*keep, "lower_bound", "upper_bound", "next_lower_bound", "violation"))


def check_not_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct forbidden values present (compared exactly; NULL is never forbidden)."""
    return df.where(F.col(col).isin(list(values))).select(F.col(col).alias("value")).distinct()


def check_not_constant(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Groups whose non-NULL ``col`` has exactly one distinct value, with that value."""
    return (df.groupBy(*by).agg(F.countDistinct(col).alias("__d"), F.max(col).alias(col))
            .where(F.col("__d") == 1).select(*by, col))


def check_not_empty_string(df: DataFrame, col: str, trim: bool = True,
                           keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``col`` is empty (after trimming white space); NULL passes."""
    c = F.col(col)
    value = F.regexp_replace(c, r"^\s+|\s+$", "") if trim else c
    out = df.where(value == F.lit(""))
    return out.select(*keep) if keep else out


def check_not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                              by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL ``col`` lies outside [at_least, at_most]."""
    share = F.try_divide(F.count(col).cast("double"), F.count(F.lit(1)).cast("double"))
    out = df.groupBy(*by).agg(share.alias("share"))
    return out.where((F.col("share") < at_least) | (F.col("share") > at_most)).select(*by, "share")


def check_recency_within(df: DataFrame, col: str, as_of: str, interval: str, by: Sequence[str], name: str) -> DataFrame:
    """Groups whose newest ``col`` (``name`` in the result) is before the moment
    ``as_of`` minus an interval such as ``1 month`` or ``36 hours``."""
    limit = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"interval {interval}")
    return df.groupBy(*by).agg(F.max(col).alias(name)).where(F.col(name) < limit)


def check_recency(df: DataFrame, col: str, as_of: str, days: int, by: Sequence[str]) -> DataFrame:
    """Groups whose newest ``col`` is before ``as_of`` minus ``days`` days."""
    limit = F.date_sub(F.to_date(F.lit(as_of)), days)
    return (df.groupBy(*by).agg(F.max(col).alias("latest_date"))
            .where(F.col("latest_date") < limit).select(*by, "latest_date"))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str,
                        keep: Sequence[str], where: Column | None = None,
                        parent_where: Column | None = None) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field``. Conditions
    choose the child rows that need a match and the parent rows that give one."""
    child = child if where is None else child.where(where)
    parent = parent if parent_where is None else parent.where(parent_where)
    keys = parent.select(F.col(field).alias("__k")).where(F.col("__k").isNotNull())
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("__k"), "left_anti").select(*keep))


def check_sequential(df: DataFrame, col: str, by: Sequence[str], order: Sequence[Column],
                     keep: Sequence[str], interval: int | Column = 1) -> DataFrame:
    """Rows whose ``col`` is not the previous row's value plus ``interval``: a
    number, or a time interval for moments."""
    prev = with_neighbour(df, by, order, [col], prefix="previous_", direction="previous")
    p = F.col("previous_" + col)
    return (prev.where(p.isNotNull() & ~(F.col(col)).eqNullSafe(p + (interval if isinstance(interval, Column) else F.lit(interval))))
            .select(*keep, p.alias("previous_" + col)))


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key combinations held by more than one row, with their row count ``n``."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_not_null(df: DataFrame, col: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col`` is NULL."""
    out = df.where(F.col(col).isNull())
    return out.select(*keep) if keep else out


def check_columns_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name`` of every one of ``columns`` that ``df`` lacks or that holds
    no value at all; all of them if there are no rows."""
    present = set(df.columns)
    filled = df.agg(*[(F.count(c) if c in present else F.lit(0).cast("bigint")).alias(c) for c in columns])
    return filled.unpivot([], list(columns), "column_name", "filled").where(F.col("filled") == 0).select("column_name")


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values`` with their row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def count_while_written(df: DataFrame, failures: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` with an observation that counts, during the next write of it, the
    rows for which each condition in ``failures`` holds. Row checks that are
    counted so need no scan of their own. A task that runs again after a loss may
    count twice, so a failure may weigh more but none is missed or made up."""
    observation = Observation()
    return df.observe(observation, *[F.count_if(failed).alias(name) for name, failed in failures.items()]), observation


def quality_gate(checks: Mapping[str, DataFrame], counted: Mapping[str, int] | None = None) -> DataFrame:
    """One row per check: check_name, failures (violation rows) and status.
    ``counted`` holds the failures of checks that were counted already."""
    parts = [df.agg(F.count(F.lit(1)).alias("failures"))
             .select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint"))
             for name, df in checks.items()]
    if counted:
        spark = SparkSession.active()
        parts.append(spark.createDataFrame(list(counted.items()), "check_name string, failures bigint"))
    gate = parts[0]
    for p in parts[1:]:
        gate = gate.unionByName(p)
    return gate.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def enforce_gate(gate: DataFrame) -> list:
    """Collect the gate (one row per check) and raise if any check failed."""
    rows = gate.collect()
    failed = [r["check_name"] for r in rows if r["status"] != "pass"]
    if failed:
        raise QualityGateFailed("failing checks: " + ", ".join(sorted(failed)))
    return rows
