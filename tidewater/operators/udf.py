"""User-function operators: chaining table functions and flat-mapping rows
with a user's Python function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_transform(df: DataFrame, *fns: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Chain table functions with ``DataFrame.transform``."""
    for fn in fns:
        df = df.transform(fn)
    return df


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str) -> DataFrame:
    """Call ``fn`` on every row (as a dict); it may yield zero or more output
    rows (dicts keyed by the output column names).

    Rows travel in Arrow batches, partitioning is kept and no shuffle is added.
    NULL reaches ``fn`` as None, whatever the column's type.
    """
    from tidewater.session import ship_package

    ship_package(df.sparkSession)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [out for rec in batch.to_pylist() for out in fn(rec)]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)
