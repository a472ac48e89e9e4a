"""WARC archives with a two-level capture index.

Archives hold one gzip member per record. Captures are sorted by their
reversed-host URL key into compressed index blocks; every index file ends in a
sparse directory of its blocks' first keys. A lookup finds the index files by
their key ranges, binary-searches the directory, and reads only the blocks and
records it needs.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import on_workers, small_batches, stored, table, work_folder

INDEX_BLOCK = 1000  # captures in a compressed index block
ARCHIVE_BYTES = 256 << 20
TASK_BYTES = 8 << 20  # of compressed records that one task reads back
MAX_INDEX_FILES = 100_000
CAPTURE = "key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """``https://www.a.com/x?y`` as ``com,a,www)/x?y``; a null url has the empty key."""
    if url is None:
        return ""
    host, slash, rest = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "", url).partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def _open(path: str, write: bool = False):
    system, inner = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    if write:
        system.create_dir(os.path.dirname(inner), recursive=True)
        return system.open_output_stream(inner, compression=None)
    return system.open_input_file(inner)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page ``first`` without the payload."""
    revisit = first is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        fields += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record's page, type, payload size and digest; a response's payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers = (None if (x := fields.get(n, "None>").rpartition(":")[2].strip("<>")) == "None" else int(x) for n in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {page} doesn't match its digest")
    return {"page_id": page, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": refers}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; returns the captures' places.

    Of equal payloads of ``least_bytes`` or more, the smallest ``page_id`` is
    the response, and the others revisit it. A null html is an empty payload.
    Rows that repeat the smallest ``page_id`` are all responses, and so are rows
    without ``page_id``. A failed attempt's archive is never referred to.
    """
    on_workers(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    own = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("sha1"))
    firsts = (own.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    marked = own.join(firsts, "sha1", "left").withColumn("first", F.expr("if(page_id > first, first, null)"))

    def write(batches):
        out, path, captures = None, "", []

        def finished() -> pa.RecordBatch:
            out.close()  # captures are named only once their archive is complete
            return pa.RecordBatch.from_pylist(captures, pa.schema([("key", pa.string()), *[(n, pa.int64()) for n in ("page_id", "offset", "length")], ("file", pa.string())])).select(["key", "page_id", "file", "offset", "length"])

        for batch in small_batches(batches, "html"):
            for row in batch.to_pylist():
                if out is None:
                    path, at, captures = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, []
                    out = _open(path, write=True)
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                packer = zlib.compressobj(3, wbits=31)
                member = packer.compress(record(row["page_id"], row["url"], row["html"].encode(), digest, row["first"], date)) + packer.flush()
                out.write(member)
                captures.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": path, "offset": at, "length": len(member)})
                at += len(member)
                if at >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return stored(marked.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the capture index; returns one row per index file with its first and last key.

    A key with many captures may go over several files.
    """
    def write(batches):
        out, path, at, blocks, waiting = None, f"{folder}/captures-{uuid.uuid4().hex}.idx", 0, [], []

        def block(rows: pa.Table) -> None:
            nonlocal out, at
            out = out or _open(path, write=True)
            sink = io.BytesIO()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(rows)
            out.write(sink.getvalue())
            blocks.append({"first": rows["key"][0].as_py(), "last": rows["key"][-1].as_py(), "offset": at, "length": sink.tell()})
            at += sink.tell()

        for batch in batches:
            waiting = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])]).combine_chunks()
            while len(waiting) >= INDEX_BLOCK:
                block(waiting.slice(0, INDEX_BLOCK))
                waiting = waiting.slice(INDEX_BLOCK)
        if len(waiting):
            block(waiting)
        if out:
            sink = io.BytesIO()
            directory = pa.Table.from_pylist(blocks)
            with pa.ipc.new_stream(sink, directory.schema) as stream:
                stream.write_table(directory)
            out.write(sink.getvalue() + sink.tell().to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "first": blocks[0]["first"], "last": blocks[-1]["last"]}])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(write, "path string, first string, last string"), "capture-index")


def _captures(path: str, keys: list[str]) -> Iterator[pa.Table]:
    """The captures of sorted ``keys`` in one index file, block by block."""
    file = _open(path)
    size = int.from_bytes(file.read_at(8, file.size() - 8), "little")
    directory = pa.ipc.open_stream(file.read_at(size, file.size() - 8 - size)).read_all().to_pydict()
    wanted = pa.array(keys)
    place = 0
    while place < len(keys):
        block = bisect_left(directory["last"], keys[place])
        end = place + 1
        while block < len(directory["last"]) and directory["first"][block] <= keys[end - 1]:
            end = bisect_right(keys, directory["last"][block], end - 1)
            rows = pa.ipc.open_stream(file.read_at(directory["length"][block], directory["offset"][block])).read_all()
            yield rows.filter(pa.compute.is_in(rows["key"], wanted))
            block += 1
        place = end


def look_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """All captures of the distinct values of ``key``; unknown keys have none, null ones are left out."""
    files = index.orderBy("first", "last").limit(MAX_INDEX_FILES + 1).collect()
    if len(files) > MAX_INDEX_FILES:
        raise ValueError(f"more than {MAX_INDEX_FILES} index files; write the index with fewer partitions")
    known = keys.sparkSession.sparkContext.broadcast(([f["first"] for f in files], [f["last"] for f in files], [f["path"] for f in files]))

    def route(batches):
        first, last, paths = known.value
        for batch in batches:
            found = [(paths[i], k) for k in batch.column("key").to_pylist() for i in range(bisect_left(last, k), bisect_right(first, k))]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["path", "key"])

    def search(batches):
        waiting: dict[str, list[str]] = {}
        for batch in batches:
            for path, key in zip(batch.column("path").to_pylist(), batch.column("key").to_pylist()):
                waiting.setdefault(path, []).append(key)
            for path, own in waiting.items():
                for found in _captures(path, own):
                    yield from found.to_batches()
            waiting.clear()

    routed = keys.where("key is not null").select("key").distinct().mapInArrow(route, "path string, key string")
    return routed.repartitionByRange("path", "key").sortWithinPartitions("path", "key").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame, total_bytes: int | None = None) -> DataFrame:
    """The record behind each capture, by one range read each.

    ``total_bytes`` of records to read decide the number of tasks; without it Spark does, by the small size of the captures' own rows.
    """
    def read(batches):
        path, file = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["file"] != path:
                    path, file = row["file"], _open(row["file"])
                found.append(parse_record(zlib.decompress(file.read_at(row["length"], row["offset"]), 31)))
            yield pa.RecordBatch.from_pylist(found, pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    tasks = () if total_bytes is None else (total_bytes // TASK_BYTES + 1,)
    ordered = captures.repartitionByRange(*tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the captures, and read every record back through the index."""
    folder = work_folder(spark, "web-archive")
    captures = write_archives(table(spark, data_dir, "pages"), folder)
    total = captures.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return read_records(look_up(captures.select("key"), write_index(captures, folder)), total)
