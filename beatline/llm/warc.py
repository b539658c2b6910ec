"""Web archives: write them, rewrite monolithic ones record by record, read them by offset.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates such a file once, as a stream, writes every record as a gzip
member of its own, and keeps a sidecar index of offsets, so that any record can
be read alone.  Files are reached through ``pyarrow.fs``, at the addresses that
Spark uses for its shared folder.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.grouping import small
from beatline.session import new_output_path, stage

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 * 1024 * 1024
PIECE = 1 << 20
GZIP = 31  # zlib's window setting for gzip headers
CAPTURED = "1970-01-01T00:00:00Z"  # pages carry no date

MANIFEST = "path string, records long"
INDEX = "path string, record_id string, record_type string, offset long, length long"
RECORDS = "page_id long, record_type string, refers_to long, url string, payload binary, payload_bytes long, header_digest string"


def record(page_id, url, payload: bytes, digest: str, first) -> bytes:
    """One WARC record: a response, or a revisit of the page ``first`` that keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {CAPTURED}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (page_id, url, html, digest, first) rows as archives of one gzip stream each; returns (path, records).

    Every attempt of a task writes files under new names, and only those of the
    attempt that succeeded are listed.
    """
    def written(batches):
        sink = None
        for batch in batches:
            for row in batch.to_pylist():
                if sink is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, at = _opened(path)
                    store.create_dir(at.rpartition("/")[0], recursive=True)
                    sink, gzip, size, records = store.open_output_stream(at, compression=None), zlib.compressobj(3, zlib.DEFLATED, GZIP), 0, 0
                raw = record(row["page_id"], row["url"], row["html"] or b"", row["digest"], row["first"])
                sink.write(gzip.compress(raw))
                size, records = size + len(raw), records + 1
                if size >= archive_bytes:
                    sink.write(gzip.flush())
                    sink.close()
                    sink = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if sink is not None:
            sink.write(gzip.flush())
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), "digest", "first").mapInArrow(written, MANIFEST)


class Inflated:
    """Reads a gzip file of one or more members as a stream, holding one piece at a time."""

    def __init__(self, source):
        self.source, self.gzip, self.ready = source, zlib.decompressobj(GZIP), b""

    def _more(self) -> bool:
        while True:
            raw = self.gzip.unconsumed_tail or self.gzip.unused_data or self.source.read(PIECE)
            if not raw:
                return False
            if self.gzip.eof:
                self.gzip = zlib.decompressobj(GZIP)
            if out := self.gzip.decompress(raw, PIECE):
                self.ready += out
                return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; empty at the end of the file."""
        while mark not in self.ready:
            if not self._more():
                if self.ready.strip():
                    raise EOFError("the archive ends inside a record")
                return b""
        out, _, self.ready = self.ready.partition(mark)
        return out + mark

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self._more():
                raise EOFError("the archive ends inside a record")
            out, self.ready = self.ready[:size], self.ready[size:]
            size -= len(out)
            yield out


def headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode().split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:] if line)}


def normalise(source, sink) -> Iterator[tuple[str, str, int, int]]:
    """Rewrite ``source`` with one gzip member per record; yields (record id, type, offset, length)."""
    stream, offset = Inflated(source), 0
    while head := stream.until(b"\r\n\r\n"):
        head = head.lstrip(b"\r\n")
        fields, gzip = headers(head), zlib.compressobj(6, zlib.DEFLATED, GZIP)
        length = sink.write(gzip.compress(head))
        for piece in stream.pieces(int(fields["content-length"]) + 4):  # the block and two line ends
            length += sink.write(gzip.compress(piece))
        length += sink.write(gzip.flush())
        yield fields["warc-record-id"], fields["warc-type"], offset, length
        offset += length


def normalise_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Rewrite every listed archive into ``folder``, each with its offset index beside it; returns the index.

    A gzip stream has no entry points, so one task reads one archive, as a
    stream of pieces.
    """
    def rewritten(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                (source_store, source_at), (store, at) = _opened(path), _opened(target)
                store.create_dir(at.rpartition("/")[0], recursive=True)
                with (source_store.open_input_stream(source_at, compression=None) as source, store.open_output_stream(at, compression=None) as sink,
                      store.open_output_stream(f"{at}.index.tsv", compression=None) as sidecar):
                    rows = []
                    for row in normalise(source, sink):
                        sidecar.write(("\t".join(map(str, row)) + "\n").encode())
                        rows.append((target, *row))
                        if len(rows) == 10_000:
                            yield _table(rows, INDEX)
                            rows = []
                if rows:
                    yield _table(rows, INDEX)

    return manifest.select("path").repartition(max(1, manifest.count()), "path").mapInArrow(rewritten, INDEX)


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[t]) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record alone, by its offset: page, type, page it refers to, URL and payload.

    ``payload_bytes`` is the length of the full payload, also for revisits, whose
    ``payload`` is null; ``header_digest`` is the digest that the record states.
    """
    def read(batches):
        path, source, rows, size = None, None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != path:
                    store, at = _opened(path := row["path"])
                    source = store.open_input_file(at)
                raw = zlib.decompress(source.read_at(row["length"], row["offset"]), GZIP)
                head, _, block = raw.partition(b"\r\n\r\n")
                fields = headers(head)
                http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
                full = fields["warc-type"] == "response"
                rows.append((_page(fields["warc-record-id"]), fields["warc-type"], _page(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
                             payload if full else None, int(headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")))
                size += len(payload)
                if size >= 4 * PIECE:
                    yield _table(rows, RECORDS)
                    rows, size = [], 0
        if rows:
            yield _table(rows, RECORDS)

    tasks = max(1, index.select("path").distinct().count())
    return index.select("path", "offset", "length").repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write (page_id, url, html) rows as archives, normalise them, and return the index of the result.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is a response and the others revisit it; rows that repeat that id
    are responses too.  A null payload is empty.
    """
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    repeated = (digested.filter(F.octet_length("html") >= min_revisit_bytes)
                .groupBy("digest").agg(F.min("page_id").alias("smallest"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    linked = (digested.join(small(stage(repeated, "warc-repeated")), "digest", "left")
              .withColumn("first", F.when(~F.col("page_id").eqNullSafe(F.col("smallest")), F.col("smallest"))))
    manifest = stage(write_archives(linked, f"{folder}/monolithic"), "warc-manifest")
    return stage(normalise_archives(manifest, f"{folder}/records"), "warc-index")


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back by its offset."""
    index = archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), new_output_path(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", F.coalesce(F.sha2("payload", 256), "header_digest").alias("payload_digest"),
                                      "record_type", "refers_to")
