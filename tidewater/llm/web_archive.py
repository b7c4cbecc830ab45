"""Web archive (WARC 1.1) files of captured pages, and their capture index.

Every page becomes one record. Of captures with the same payload the one with
the smallest ``page_id`` is stored as a response, the others as revisits that
refer to it. Spark's text writer stores the records: a record ends with two
line breaks, which is the row separator.

Reading the archives back gives each file's captures, a run sorted by URL key
and time. The runs are dealt by key range and merged with a loser tree, so the
whole index is one capture history after the other.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, shared_folder, ship_package, stored

RECORD_END = b"\r\n\r\n"
LEAST_REVISITED_BYTES = 0
RECORD_ID = "urn:page:"

CAPTURE_COLUMNS = ("url_key string, captured_at string, page_id long, url string, record_type string, "
                   "refers_to long, payload_bytes long, payload_digest string, file string, offset long, length long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it. Base 32 with the
    digits 0-9A-V is what ``conv`` gives, fifteen hexadecimal digits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, size), 16, 32), size * 4 // 5, "0")
             for at, size in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(pages: DataFrame, captured_at: datetime, least_revisited: int = LEAST_REVISITED_BYTES) -> DataFrame:
    """``record``: the text of each page's record, without its end. Pages need
    ``page_id, url, html``; a null html is an empty payload, a null url an empty
    one. Payloads below ``least_revisited`` bytes are always stored. Rows that
    repeat both id and payload of a response are responses too."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"digest": base32_sha1(F.col("html").cast("binary")), "size": F.octet_length("html").cast("long")})
    payloads = pages.where(F.col("size") >= least_revisited).select("page_id", "digest")
    first = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where(
        "refers_to < last").drop("last")
    # stored, so that its real size decides how it is joined to the payloads
    revisits = stored(payloads.join(first, "digest").where("page_id > refers_to").distinct(), "revisits")
    known = pages.join(revisits, ["page_id", "digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    headers = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"),
        F.lit(f"\r\nWARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"\r\nWARC-Refers-To: <{RECORD_ID}"), F.col("refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size")), F.lit("\r\n\r\n"))
    return known.select(F.concat(headers, block).alias("record"))


def write_archives(pages: DataFrame, folder: str, captured_at: datetime) -> None:
    """One WARC file per partition of the pages."""
    warc_records(pages, captured_at).write.option("lineSep", RECORD_END.decode()).text(folder)


def url_key(url: str) -> str:
    """Host labels from the top domain down, then the path: captures of one site
    sort together, whatever the scheme or a leading ``www``."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # a malformed address sorts as it stands
        return url.lower()
    rest = (parts.path or "/").rstrip("/") or "/"
    return ",".join(reversed(host.split("."))) + ")" + rest.lower() + (f"?{parts.query.lower()}" if parts.query else "")


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], memoryview, int, int]]:
    """Headers, block, offset and length of each record of an archive file."""
    at, view = 0, memoryview(data)
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:stop].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        start = stop + 4
        end = start + int(headers["content-length"])
        yield headers, view[start:end], at, end + len(RECORD_END) - at
        at = end + len(RECORD_END)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, sorted by URL key, time and page within each file.
    A response's size and digest are worked out from its payload; a revisit's
    are those that it states."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                run = []
                for headers, block, offset, length in parse_archive(content.as_buffer().to_pybytes()):
                    raw = bytes(block)
                    http, _, payload = raw.partition(b"\r\n\r\n")
                    if headers["warc-type"] == "response":
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    else:
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    url = headers["warc-target-uri"]
                    run.append((url_key(url), headers["warc-date"], _page(headers["warc-record-id"]), url,
                                headers["warc-type"], _page(headers.get("warc-refers-to")), size, digest,
                                file, offset, length))
                run.sort(key=_history_order)
                yield _capture_batch(run)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(captures, CAPTURE_COLUMNS)


def _history_order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[8], capture[9]


def _capture_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    names, types = zip(*(column.split() for column in CAPTURE_COLUMNS.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, kind in zip(columns, types)], list(names))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: inner nodes keep the run that lost
    there, so replacing the winner takes one comparison per level."""
    heads = [0] * len(runs)
    keys = [_history_order(run[0]) if run else None for run in runs]

    def before(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and keys[a] <= keys[b]

    size = len(runs)
    losers = [0] * max(1, size)
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and keys[best] is not None:
        yield runs[best][heads[best]]
        heads[best] += 1
        keys[best] = _history_order(runs[best][heads[best]]) if heads[best] < len(runs[best]) else None
        node = (best + size) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_index(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page: partitions hold ranges of
    that order, rows within them are merged from the files' runs."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(row[8], []).append(row)
        for run in runs.values():
            run.sort(key=_history_order)  # takes one pass where the shuffle kept a run's order
        merged: list[tuple] = []
        for row in merge_runs(list(runs.values())):
            merged.append(row)
            if len(merged) == 10_000:
                yield _capture_batch(merged)
                merged = []
        yield _capture_batch(merged)

    return captures.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE_COLUMNS)


def capture_index(spark: SparkSession, tables_dir: str, captured_at: datetime | None = None) -> DataFrame:
    """Archive all pages, read the archives back and return their merged index."""
    ship_package(spark)
    folder = shared_folder(spark, "web-archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder, captured_at or datetime.now(UTC))
    index = merge_index(stored(read_captures(spark, folder), "captures"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "file", "offset", "length")
