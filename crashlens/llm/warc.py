"""WARC archives written from and read back as tables of record chunks.

A record's payload travels as rows of (record, chunk number, bytes), so neither writing nor
reading ever holds more than one chunk of a payload in Python, and digests are carried along
from chunk to chunk. Of records with equal payloads, that with the smallest id holds it
(``response``); the others refer to it (``revisit``).

Each record is a gzip member of its own, as usual for archives. Each task writes one archive into
the output folder, which must be shared by the executors (a mounted path, or a store that pyarrow
reaches). An archive counts once its task has succeeded:
its path then is in the manifest, and readers only open archives listed there. So a lost
executor or a repeated task leaves at most an unlisted file behind.

Odd rows: a null payload counts as empty; a null URL leaves its header out; a null id is kept as
null and never chosen while another has an id; repeated rows are all responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import checkpointed

CHUNK_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"


# Hadoop's names of stores that pyarrow knows by another one.
_STORE_NAMES = (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "file:///dbfs/"))


def store_uri(folder: str) -> str:
    """The name under which pyarrow finds a folder that Spark names ``folder``."""
    for name, known in _STORE_NAMES:
        if folder.startswith(name):
            return known + folder[len(name):].lstrip("/")
    return "file://" + folder[5:] if folder.startswith("file:") and not folder.startswith("file://") else folder


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_uri(folder))


def record_chunks(pages: DataFrame, record_id: str = "page_id", url: str = "url", payload: str = "html",
                  chunk_bytes: int = CHUNK_BYTES, revisit_bytes: int = 0) -> DataFrame:
    """(id, url, digest, size, refers_to, chunk, data): the chunks of each record in order, one
    without data for revisits and empty payloads. Payloads under ``revisit_bytes`` are never
    revisits."""
    rows = pages.select(F.col(record_id).cast("long").alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("data"))
    rows = rows.withColumns({"digest": F.sha1("data"), "size": F.octet_length("data").cast("long")})
    facts = checkpointed(rows.select("id", "digest", "size"))
    firsts = facts.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("id").alias("first_id"))
    # Revisits alone travel to the payloads' rows.
    revisits = facts.join(firsts, "digest").where(~F.col("id").eqNullSafe(F.col("first_id"))).select(
        F.col("id").alias("own_id"), F.col("digest").alias("own_digest"), F.col("first_id").alias("refers_to")).distinct()
    decided = rows.join(revisits, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest")), "left")
    last = F.when(F.col("refers_to").isNotNull() | (F.col("size") == 0), F.lit(0).cast("long")).otherwise(
        F.expr(f"(size - 1) div {chunk_bytes}"))
    chunk = F.when(F.col("refers_to").isNull(), F.substring(
        F.col("data"), (F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)))
    return decided.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "id", "url", "digest", "size", "refers_to", "chunk", chunk.alias("data"))


def _head(id: int | None, url: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """The WARC header and the HTTP header inside the record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    revisit = refers_to is not None
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_ID}{'' if id is None else id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"Content-Length: {len(http) + (0 if revisit else size)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _end(record: gzip.GzipFile | None) -> None:
    if record is not None:
        record.write(b"\r\n\r\n")
        record.close()


def write(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the records to archives in ``folder``; returns the manifest (path, records)."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        path, out, record, records = f"{base}/{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            for row in range(len(batch)):
                id, url, digest, size, refers_to, chunk, data = (column[row].as_py() for column in batch.columns)
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                if chunk == 0:
                    _end(record)
                    record = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0)
                    record.write(_head(id, url, digest, size, refers_to))
                    records += 1
                if data:
                    record.write(data)
        if out is not None:
            _end(record)
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64())], ["path", "records"])

    return checkpointed(chunks.mapInArrow(written, "path string, records long"))


def _headers(stream) -> dict[str, str]:
    """Header lines up to the blank one; empty at the end of the archive."""
    found: dict[str, str] = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").removeprefix(_ID)
    return int(digits) if digits else None


def archive_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """(id, type, refers_to, size, chunk, last, digest, intact, data) of each chunk of an open
    archive. ``digest`` covers the payload up to the chunk's end; for revisits it is the one
    recorded. ``intact`` says whether a record's last digest is the recorded one."""
    while head := _headers(stream):
        http = _headers(stream)
        kind, size = head["warc-type"], int(http["content-length"])
        id, refers_to = _number(head["warc-record-id"]), _number(head.get("warc-refers-to"))
        recorded = head["warc-payload-digest"].removeprefix("sha1:")
        if kind == "revisit":
            yield id, kind, refers_to, size, 0, True, recorded, True, None
        else:
            running, left, chunk = hashlib.sha1(), size, 0
            while left or not chunk:
                data = stream.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"record {id} ends {left} bytes early")
                running.update(data)
                left -= len(data)
                digest = base64.b32encode(running.digest()).decode()
                yield id, kind, refers_to, size, chunk, not left, digest, bool(left) or digest == recorded, data
                chunk += 1
        stream.readline(), stream.readline()


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds.values())],
                                      list(kinds))


def read(manifest: DataFrame, folder: str, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives in ``manifest``, one task for each archive."""
    kinds = {"id": pa.int64(), "type": pa.string(), "refers_to": pa.int64(), "size": pa.int64(), "chunk": pa.int64(),
             "last": pa.bool_(), "digest": pa.string(), "intact": pa.bool_(), "data": pa.binary()}

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_file(path) as archive, gzip.GzipFile(fileobj=archive) as stream:
                for row in archive_chunks(stream, chunk_bytes):
                    rows.append(row if with_data else (*row[:-1], None))
                    held += 200 + len(row[-1] or b"") * with_data
                    if held >= 16 * CHUNK_BYTES:
                        yield _batch(rows, kinds)
                        rows, held = [], 0
            yield _batch(rows, kinds)

    archives = max(1, manifest.count())
    schema = ("id long, type string, refers_to long, size long, chunk long, last boolean, digest string, "
              "intact boolean, data binary")
    return manifest.select("path").repartition(archives, "path").mapInArrow(read_back, schema)
