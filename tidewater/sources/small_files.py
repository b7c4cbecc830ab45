"""Many small files, Avro or text, on a disk that all tasks mount.

Hadoop's local file system starts a process for each file and folder that it
makes, to set permissions. Tasks that write thousands of small files there open
them directly instead.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import ship_package
from tidewater.sources.sinks import path_exists


def mounted_folder(path: str) -> str | None:
    """``path`` as the operating system names it, or None if it isn't on a mounted disk."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path if path.startswith("/") else None
    return "/" + rest.lstrip("/") if scheme == "file" else None


def partition_folder(column: str, value: object) -> str:
    """The folder of one partition, named as Spark names and reads it."""
    text = "" if value is None else str(value)
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", text)
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def folder_without(spark: SparkSession, path: str, column: str, values: Iterable[object]) -> str | None:
    """The mounted folder at ``path`` if it holds no partition of ``column`` with one
    of ``values``, else None."""
    folder = mounted_folder(path)
    held = folder and any(path_exists(spark, f"{folder}/{partition_folder(column, v)}") for v in values)
    return None if held else folder


def _long(n: int) -> bytes:
    """Avro's variable-length int and long."""
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


@lru_cache(maxsize=1 << 16)
def _value(value: str | int) -> bytes:
    if isinstance(value, int):
        return _long(value)
    text = value.encode()
    return _long(len(text)) + text


def avro_file(schema: str, records: Iterable[Sequence[str | int]]) -> bytes:
    """An Avro file of ``records``, whose fields are strings, ints or longs in the
    order of ``schema``."""
    encoded = [b"".join(map(_value, record)) for record in records]
    block = b"".join(encoded)
    sync = hashlib.md5(block).digest()
    schema = json.dumps(json.loads(schema), separators=(",", ":"))
    header = b"".join([b"Obj\x01", _long(2), *map(_value, ("avro.schema", schema, "avro.codec", "null")), _long(0), sync])
    return header + _long(len(encoded)) + _long(len(block)) + block + sync


def text_file(rows: Iterable[Sequence[str]]) -> bytes:
    """One line per row, which has a single field."""
    return "".join(f"{line}\n" for line, in rows).encode()


def write_partitions(rows: DataFrame, folder: str, partition_by: Sequence[str], encode: Callable[[Iterable], bytes],
                     suffix: str) -> int:
    """Write the partitions of ``rows`` below ``folder``, a mounted folder that holds
    none of them yet, and return the number of files. The columns of
    ``partition_by`` come last. A partition's rows must follow one another within
    a task; each task writes them to one file, which ``encode`` makes. A repeated
    task writes the same files again."""
    ship_package(rows.sparkSession)
    fields = len(rows.columns) - len(partition_by)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        records = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        files = 0
        for partition, group in groupby(records, key=lambda row: row[fields:]):
            target = os.path.join(folder, *map(partition_folder, partition_by, partition))
            os.makedirs(target, exist_ok=True)
            with open(f"{target}/part-{task:05d}.{suffix}", "wb") as file:
                file.write(encode(row[:fields] for row in group))
            files += 1
        yield pa.record_batch([pa.array([files], pa.int64())], ["files"])

    return sum(r.files for r in rows.mapInArrow(write, "files long").collect())
