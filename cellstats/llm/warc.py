"""WARC archives of web pages: written with an index, read back by byte range.

Every record is a gzip member of its own.  Writing returns the index (one row per record:
file, offset, length, url, digest), and reading takes any rows of it: records that lie close
together in a file come in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstats.llm import files

FILE_BYTES = 1 << 30  # an archive file is closed at this size
READ_BYTES = 8 << 20  # records are read together up to this many bytes
GAP_BYTES = 64 << 10  # and across unwanted records up to this size
TASK_BYTES = 32 << 20  # archive bytes that a reading task takes, about

_INDEX = "file string, offset long, length long, url string, digest string"
_PRINTABLE = "".join(map(chr, range(33, 127)))


def with_originals(pages: DataFrame, id_col: str, url_col: str, html_col: str, least_bytes: int = 1000) -> DataFrame:
    """id, url, payload, digest and refers_to: the largest id among equal payloads, null for that page itself.

    Payloads under ``least_bytes`` refer to none.  A null payload is empty.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("payload"),
                        F.sha1(html.cast("binary")).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (rows.join(repeated, "digest", "left")
            .select("id", "url", "payload", "digest", F.when(~F.col("original").eqNullSafe(F.col("id")), F.col("original")).alias("refers_to")))


def _record(page: str | None, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    head = {"WARC-Type": "response" if original is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page is None else urllib.parse.quote(page)}>",
            "WARC-Date": date,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block))}
    if url is not None:
        head["WARC-Target-URI"] = urllib.parse.quote(url, safe=_PRINTABLE)
    if original is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{urllib.parse.quote(original)}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``with_originals`` as archive files under ``folder``; returns their index.

    Only files that the index names count: a task that ran twice leaves a file no index names.
    So save the index before reading the archives.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            file, offset, index = files.new_file(folder, ".warc.gz"), 0, []
            with files.new_stream(file) as out:
                while row is not None and offset < FILE_BYTES:
                    page, url, payload, digest, original = row
                    record = _record(page, url, payload.encode(), digest, original, date)
                    out.write(record)
                    index.append((file, offset, len(record), url, digest))
                    offset += len(record)
                    row = next(rows, None)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                             ["file", "offset", "length", "url", "digest"])  # once the file is whole

    return rows.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string")).mapInArrow(write, _INDEX)


def _parse(raw: bytes, payload: bool) -> tuple:
    head, _, block = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, original = (urllib.parse.unquote(fields[k][10:-1]) if k in fields else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
    if fields["WARC-Type"] == "revisit":  # the payload is in the record it refers to
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest, body = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), None
    else:
        size, digest = len(body), hashlib.sha1(body).hexdigest()
    return page or None, size, digest, fields["WARC-Type"], original, body.decode() if payload and body is not None else None


def read_archives(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records that rows of an index name: page_id (as text), payload_bytes, payload_digest, record_type, refers_to, payload.

    Size and digest are those of the full payload, computed from it for responses.  A revisit's
    payload is null, and so are all without ``payload``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            while wanted:
                file, start, length = wanted[0]
                end, n = start + length, 1
                while n < len(wanted) and wanted[n][0] == file and wanted[n][1] - end <= GAP_BYTES and wanted[n][1] + wanted[n][2] - start <= READ_BYTES:
                    end, n = max(end, wanted[n][1] + wanted[n][2]), n + 1
                raw = files.read_bytes(file, start, end - start)
                found = [_parse(raw[at - start:at - start + size], payload) for _, at, size in wanted[:n]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), *[pa.string()] * 4))],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                wanted = wanted[n:]

    tasks = max(1, (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES)  # an index is small, what it names is not
    return index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload string")
