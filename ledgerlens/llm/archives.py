"""WARC archives and the ordered index of their captures.

Tasks write pages into WARC files of bounded size, one compressed member per
record. A page with the same payload as an earlier one becomes a revisit record,
which refers to the response that holds the payload.

The index is made from the files: each is read from start to end and gives a
run of captures, sorted by URL key, time and id. The runs are then merged:
captures go to ranges of the order, and each range merges what it got of the
runs with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged
from ledgerlens.session import shared_dir

REVISIT_BYTES = 100  # smaller payloads are always stored
ARCHIVE_BYTES = 64 << 20  # payload in one file, about
LEVEL = 4
READ_BYTES = 64 << 10
CAPTURED_AT = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {
    "url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(), "archive": pa.string(), "offset": pa.int64(),
}
SCHEMA = ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in FIELDS.items())


def url_key(url: str) -> str:
    """Host in reverse order, then path and query, all in lower case: captures of a site lie together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # such as an open bracket in the host
        return url.strip().lower()
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path.rstrip("/") or "/") + query


def record(page_id: int, url: str, at: str, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record with its HTTP response; a revisit has the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Date: {at}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _members(stream) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each compressed member of a file."""
    offset, left = 0, b""
    while left := left or stream.read(READ_BYTES):
        member, content = zlib.decompressobj(wbits=31), []
        start = offset
        while True:
            content.append(member.decompress(left))
            offset += len(left) - len(member.unused_data)
            left = member.unused_data
            if member.eof:
                break
            left = stream.read(READ_BYTES)
            if not left:
                raise EOFError("the archive ends inside a record")
        yield start, b"".join(content)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _page(urn: str) -> int:
    return int(urn.removeprefix("<urn:page:").removesuffix(">"))


def read_archive(path: str) -> Iterator[tuple]:
    """Captures of one file in ``FIELDS`` order; size and digest of a response are those of the payload read."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as stream:
        for offset, data in _members(stream):
            head, _, rest = data.partition(b"\r\n\r\n")
            warc = _headers(head)
            head, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
            if warc["warc-type"] == "revisit":
                size, digest = int(_headers(head)["content-length"]), warc["warc-payload-digest"].removeprefix("sha256:")
                refers_to = _page(warc["warc-refers-to"])
            else:
                size, digest, refers_to = len(payload), hashlib.sha256(payload).hexdigest(), None
            url, at, page_id = warc["warc-target-uri"], warc["warc-date"], _page(warc["warc-record-id"])
            yield url_key(url), at, page_id, url, warc["warc-type"], size, digest, refers_to, path, offset


def written(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html, captured_at)`` to WARC files in ``folder``; returns ``(archive, records)``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the smallest ``page_id``
    is the response. A task that runs again writes other files, and only those of the
    run that counted are returned. ``folder`` is a URI that every worker can write to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, size, records = None, "", 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                payload = row["html"].encode("utf-8")
                data = record(row["page_id"], row["url"], row["captured_at"], payload, len(payload), row["digest"], row["refers_to"])
                out.write(gzip.compress(data, LEVEL, mtime=0))
                size, records = size + len(payload), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    done.append((f"{folder}/{name}", records))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        archives, counts = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(archives, pa.string()), pa.array(counts, pa.int64())], names=["archive", "records"])

    rows = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.coalesce(F.col("captured_at").cast("string"), F.lit(CAPTURED_AT)).alias("captured_at"),
    )
    rows = rows.where("page_id is not null").withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    large = rows.where(F.octet_length("html") >= REVISIT_BYTES)
    first = large.groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisit = (F.col("digest") == F.col("same")) & (F.octet_length("html") >= REVISIT_BYTES)
    joined = rows.join(first, revisit, "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
    return staged(joined.select(*rows.columns, "refers_to").mapInArrow(run, "archive string, records long"), "archives")


class LoserTree:
    """Merges sorted runs: each next item costs one comparison per level.

    Leaves are the runs' first items. Every inner node keeps the loser of its match,
    and the winner of all matches is the next item.
    """

    def __init__(self, runs: list[Iterator], key: Callable) -> None:
        self.runs, self.key = [iter(run) for run in runs], key
        self.items = [next(run, None) for run in self.runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for leaf in range(len(runs)):
            self._play(leaf)

    def _before(self, a: int, b: int) -> bool:
        if self.items[a] is None or self.items[b] is None:
            return self.items[b] is None
        return (self.key(self.items[a]), a) < (self.key(self.items[b]), b)

    def _play(self, leaf: int) -> None:
        node = (leaf + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # the first to come waits for its opponent
                self.losers[node] = leaf
                return
            if self._before(self.losers[node], leaf):
                self.losers[node], leaf = leaf, self.losers[node]
            node //= 2
        self.winner = leaf

    def __iter__(self) -> Iterator:
        while self.runs and (item := self.items[self.winner]) is not None:
            yield item
            self.items[self.winner] = next(self.runs[self.winner], None)
            self._play(self.winner)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, FIELDS.values())], names=list(FIELDS))


def capture_runs(archives: DataFrame) -> DataFrame:
    """The captures of each file of ``archives(archive)``, in order within a file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                yield _batch(sorted(read_archive(path), key=_order))

    files = archives.count()
    return archives.select("archive").repartition(max(1, files)).mapInArrow(run, SCHEMA)


def merged(runs: DataFrame) -> DataFrame:
    """Captures of sorted runs in one global order: by URL key, time and page id.

    Partitions are consecutive ranges of the order, and rows are sorted in each. Very
    many captures of one URL fall into several ranges. A range holds only small index
    rows, so Spark's shuffle partitions bound its memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[tuple]] = []
        for batch in batches:  # a run's rows arrive in order; a step back starts another run
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if not parts or _order(row) < _order(parts[-1][-1]):
                    parts.append([])
                parts[-1].append(row)
        some = []
        for row in LoserTree(parts, _order):
            some.append(row)
            if len(some) == 10_000:
                yield _batch(some)
                some = []
        yield _batch(some)

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(run, SCHEMA)


def capture_histories(pages: DataFrame) -> DataFrame:
    """Archive all ``pages`` in the shared folder, read the files back and merge their captures.

    Returns ``FIELDS`` in global order, one row for each page with an id. Null html and
    urls count as empty. ``captured_at`` may be missing or null: ``CAPTURED_AT`` holds then.
    """
    if "captured_at" not in pages.columns:
        pages = pages.withColumn("captured_at", F.lit(CAPTURED_AT))
    folder = shared_dir(pages.sparkSession, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    return merged(staged(capture_runs(written(pages, folder)), "capture-runs"))
