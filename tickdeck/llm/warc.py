"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip members of WARC files, so each record can be read
alone. The index lists every capture under its URL with the host reversed. It is
sorted and cut into compressed blocks, and a sparse directory keeps the first
entry of each block. A lookup searches the directory, reads one block, and then
the one range of the archive that holds the record.

Tasks write and read the archives through Arrow's file systems, below a folder
that all machines share. A task that is run again writes a new file, and only
files named in the written index count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.llm.arrays import slices
from tickdeck.llm.storage import expect_long_texts, saved, shared
from tickdeck.session import new_work_dir
from tickdeck.sources.tables import read_table

BLOCK_ENTRIES = 2000
CAPTURED = "2025-01-01T00:00:00Z"
READ_BYTES = 4 << 20
TASK_BYTES = 32 << 20


def url_key(url: str | None) -> str:
    """The URL in sorting order of the index: host parts reversed, then path and query; ``-`` without a host."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").encode("idna", "ignore").decode(), parts.port
    except ValueError:
        return "-)" + quote(url or "", safe="/:?&=%#")
    port = f":{port}" if port and port not in (80, 443) else ""
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + port + ")" + quote(path, safe="/:?&=%+,;@!$'()*~") if host else "-)" + quote(url or "", safe="/:?&=%#")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str = CAPTURED) -> bytes:
    """One WARC record. A revisit has the HTTP head of its page but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": quote(url or "", safe="/:?&=%+,;@!$'()*~#[]"),
        "WARC-Date": captured,
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    fields["Content-Length"] = str(len(head) + len(payload))
    return b"".join([b"WARC/1.1\r\n", "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode(), b"\r\n", head, payload, b"\r\n\r\n"])


def parse(data: bytes) -> dict:
    """The fields of one record, with ``page_id``, ``refers_to``, ``payload_bytes`` and ``payload`` (null in a revisit).

    A response whose payload differs from its digest or length is damaged and raises ``ValueError``.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(next(x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length")))
    page = {k: int(v) if (v := fields.get(name, "")[10:-1]) else None
            for k, name in (("page_id", "WARC-Record-ID"), ("refers_to", "WARC-Refers-To"))}
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != length or payload_digest(payload) != fields["WARC-Payload-Digest"][5:]):
        raise ValueError(f"The payload of record {fields['WARC-Record-ID']} does not match its digest.")
    return page | {"record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"], "payload_bytes": length,
                   "payload_digest": fields["WARC-Payload-Digest"][5:], "payload": payload if response else None}


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``: the smallest ``page_id`` with the same payload, null for that page itself.

    Payloads of fewer than ``least_bytes`` bytes never refer to another.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = own.withColumn("digest", F.sha1("html"))
    repeated = saved(keyed.filter(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").select("digest", "first"), "warc")
    return keyed.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``with_first_copies`` as a record; returns the captures: ``key, page_id, file, offset, length``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for part in slices(batches, "html"):
            if out is None:
                system.create_dir(root)
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                data = gzip.compress(record(page_id, url, html.encode(), refers_to), 5, mtime=0)
                out.write(data)
                rows.append((url_key(url), page_id, name, offset, len(data)))
                offset += len(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    expect_long_texts(pages.sparkSession)
    return saved(pages.mapInArrow(run, "key string, page_id long, file string, offset long, length long"), "warc")


def write_index(captures: DataFrame, folder: str, entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Sort the captures into compressed blocks of ``entries`` lines, one file a task.

    Returns the shards: each index file with its first key and page and the name
    of its directory file. There are as many as partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, offset, out, directory, waiting = uuid.uuid4().hex, 0, None, [], []

        def block(lines: list[tuple]) -> None:
            nonlocal offset
            data = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode(), 6)
            out.write(data)
            directory.append((*lines[0][:2], offset, len(data)))
            offset += len(data)

        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            if out is None and waiting:
                system.create_dir(root)
                out = system.open_output_stream(f"{root}/{name}.blocks", compression=None)
            while len(waiting) >= entries:
                block(waiting[:entries])
                waiting = waiting[entries:]
        if waiting:
            block(waiting)
        if out is not None:
            out.close()
            with system.open_output_stream(f"{root}/{name}.directory", compression=None) as file:
                file.write("\n".join("\t".join(map(str, d)) for d in directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*directory[0][:2], name)], ["key", "page_id", "shard"])

    ordered = captures.select("key", F.coalesce("page_id", F.lit(-1)).alias("page_id"), "file", "offset", "length")
    ordered = ordered.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return saved(ordered.mapInArrow(run, "key string, page_id long, shard string"), "warc")


class Index:
    """Looks up captures in the shards; keeps the directory and the block read last."""

    def __init__(self, folder: str):
        self.system, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.directory, self.block_at, self.block = None, [], None, []

    def find(self, shard: str, key: str, page_id: int) -> list[tuple[str, int, int]]:
        """``file, offset, length`` of the captures of this URL key and page."""
        if shard != self.shard:
            with self.system.open_input_file(f"{self.root}/{shard}.directory") as file:
                lines = [line.split("\t") for line in file.read().decode().split("\n")]
            self.directory = [((k, int(p)), int(a), int(n)) for k, p, a, n in lines]
            self.shard, self.block_at = shard, None
        found, wanted = [], (key, page_id)
        at = max(0, bisect_right(self.directory, wanted, key=lambda d: d[0]) - 1)
        while at >= 0:
            if at != self.block_at:
                _, offset, length = self.directory[at]
                with self.system.open_input_file(f"{self.root}/{shard}.blocks") as file:
                    data = zlib.decompress(file.read_at(length, offset)).decode()
                self.block = [((k, int(p)), f, int(a), int(n)) for k, p, f, a, n in (x.split("\t") for x in data.split("\n"))]
                self.block_at = at
            stop = bisect_right(self.block, wanted, key=lambda e: e[0])
            start = stop
            while start and self.block[start - 1][0] == wanted:
                start -= 1
            found += [e[1:] for e in self.block[start:stop]]
            if start:  # equal entries may begin in the block before
                break
            at -= 1
        return found


def locate(wanted: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """``file, offset, length`` of the captures of every wanted ``url, page_id``; repeated requests count once."""
    starts = sorted((r["key"], r["page_id"], r["shard"]) for r in shards.collect())
    bounds = shared(wanted.sparkSession, starts)

    @F.pandas_udf("key string, shard string")
    def assign(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        starts = bounds()
        for urls, pages in parts:
            keys = [url_key(u) for u in urls]
            yield pd.DataFrame({"key": keys, "shard": [
                starts[max(0, bisect_right(starts, (k, p), key=lambda s: s[:2]) - 1)][2] for k, p in zip(keys, pages)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, last = Index(folder), None
        for batch in batches:
            found = []
            for request in zip(*(c.to_pylist() for c in batch.columns)):
                if request != last:
                    found += index.find(*request)
                last = request
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                             ["file", "offset", "length"])

    asked = wanted.select("url", F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"))
    if not starts:
        return asked.sparkSession.createDataFrame([], "file string, offset long, length long")
    asked = asked.withColumn("_at", assign("url", "page_id")).select("_at.shard", "_at.key", "page_id")
    asked = asked.repartitionByRange("shard", "key", "page_id").sortWithinPartitions("shard", "key", "page_id")
    return asked.mapInArrow(run, "file string, offset long, length long")


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """Read the records at these places; neighbouring ones with a single range read."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            while rows:
                name, start, size = rows[0]
                count = 1
                while count < len(rows) and rows[count][:2] == (name, start + size) and size + rows[count][2] <= READ_BYTES:
                    size += rows[count][2]
                    count += 1
                with system.open_input_file(f"{root}/{name}") as file:
                    data = file.read_at(size, start)
                yield pa.RecordBatch.from_pylist(
                    [parse(gzip.decompress(data[a - start : a - start + n])) for _, a, n in rows[:count]], schema=schema)
                rows = rows[count:]

    # The places are far smaller than the records: tasks are sized by what they read.
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ordered = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all stored pages, then look every one of them up in the index and read its record back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = new_work_dir(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace(":", "://", 1)
    shards = write_index(write_archives(with_first_copies(pages), folder), folder)
    places = saved(locate(pages, shards, folder), "warc")
    return read_records(places, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
