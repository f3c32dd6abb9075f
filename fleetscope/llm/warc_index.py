"""WARC archives of web pages, and the merged index of their captures.

Pages are written as WARC records; a page whose payload is already there becomes a
revisit record without the payload. Reading an archive file gives its captures sorted
by URL key and time, one run for each file. Runs are merged range by range: every task
takes its range of the keys out of all runs and merges them with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import sys
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# Keeps an archive file small enough to be read by one task.
RECORDS_PER_FILE = 2000
RECORD_END = "\r\n\r\n"
ID_PREFIX = "urn:capture:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = (
    "url_key string, captured_at string, record_id string, record_type string, url string, payload_bytes long, "
    "payload_digest string, refers_to string, file string, offset long, length long"
)
NAMES = [field.split()[0] for field in CAPTURE.split(", ")]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks cannot end it early."""
    line = F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7f]", "%20"), F.lit("\r\n"))
    return F.coalesce(line, F.lit(""))


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_revisit_bytes: int = 0,
) -> None:
    """Write one WARC record for each row into compressed files under ``path``.

    Of equal payloads of at least ``least_revisit_bytes`` the row with the smallest id is
    a response and the others revisit it; rows that repeat that id are responses too. A
    null page is an empty payload. ``captured_at`` is a time in the archive's own format.
    """

    @F.pandas_udf("string")
    def digest(payloads: pd.Series) -> pd.Series:
        return pd.Series([payload_digest(p.encode("utf-8", "replace")) for p in payloads], dtype=object)

    rows = pages.select(
        F.col(page_id).alias("id"),
        F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"),
        captured_at.alias("captured_at"),
    )
    known = rows.withColumns({"digest": digest("payload"), "size": F.octet_length("payload")})
    firsts = materialize(
        known.groupBy("digest", "size").agg(F.min("id").alias("first_id")).where(F.col("size") >= least_revisit_bytes),
        "payload_firsts",
    )
    told = known.join(firsts, ["digest", "size"], "left")
    revisit = F.coalesce(F.col("id") != F.col("first_id"), F.col("id").isNull() & F.col("first_id").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\n"),
        header("WARC-Record-ID", F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.col("captured_at")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{ID_PREFIX}"), F.col("first_id").cast("string"), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        F.lit("Content-Type:application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit("\r\n\r\n"),
        block,
    )
    archives = told.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    archives.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and block of every record of an unpacked archive."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:body].decode("utf-8").split("\r\n")[1:-2]
        headers = {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = body + int(headers["Content-Length"])
        yield at, end - at, headers, content[body:end]
        at = end + len(RECORD_END)


def url_key(url: str) -> str:
    """Sort key that keeps a domain's hosts together: ``com,example,www)/path?query``."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def capture(name: str, at: int, length: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {name} at {at}")
    bare = lambda value: value[1:-1].removeprefix(ID_PREFIX) if value else None
    url = headers.get("WARC-Target-URI")
    return (
        url_key(url or ""),
        headers.get("WARC-Date"),
        bare(headers["WARC-Record-ID"]),
        headers["WARC-Type"],
        url,
        int(http.rpartition(b"Content-Length: ")[2]),
        digest,
        bare(headers.get("WARC-Refers-To")),
        name,
        at,
        length,
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Captures of every archive file, sorted within the file: its ``run``."""

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                found = [capture(name, *record) for record in records(gzip.decompress(content))]
                found.sort(key=capture_order)
                frame = pd.DataFrame(found, columns=NAMES).astype({"payload_bytes": "int64", "offset": "int64"})
                yield frame.assign(place=range(len(frame)))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(sort, f"{CAPTURE}, place long")


def capture_order(row: tuple) -> tuple:
    """URL key, time, then where the record lies."""
    return row[0], row[1] or "", row[8], row[9]


class LoserTree:
    """Merges sorted runs. Each inner node keeps the loser of its match, so the next
    item takes one match for each level of the tree."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self.play(run)

    def before(self, a: int, b: int) -> bool:
        """Whether run ``a`` goes first; an ended run goes last."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return self.heads[a] <= self.heads[b]

    def play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] == -1:
                # The first to come waits here for its opponent.
                self.losers[node] = run
                return
            if self.before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[first := self.losers[0]] is not None:
            yield self.heads[first]
            self.heads[first] = next(self.runs[first], None)
            self.play(first)


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in one global order of URL key, time and place in the archives.

    Partitions hold consecutive ranges of the order.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_run: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch[NAMES].itertuples(index=False, name=None):
                by_run.setdefault(row[8], []).append((capture_order(row), row))
        merged = [row for _, row in LoserTree([iter(rows) for rows in by_run.values()])]
        for first in range(0, len(merged), 10_000):
            yield pd.DataFrame(merged[first : first + 10_000], columns=NAMES)

    order = ["url_key", F.coalesce("captured_at", F.lit("")), "file", "offset"]
    return runs.repartitionByRange(*order).sortWithinPartitions("file", "place").mapInPandas(merge, CAPTURE)
