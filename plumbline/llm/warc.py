"""Web archives written and read as tables of payload chunks.

A record travels as rows (record, chunk number, at most `chunk_bytes` of payload), so no step holds a
whole oversized payload in Python. The digest is carried from chunk to chunk. Archives are WARC 1.1
files of gzip members, one member per record; repeated payloads are stored once and referred to.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.files import create, open_file, read_files
from plumbline.operators.joins import materialize
from plumbline.session import fresh_dir

CHUNK_BYTES = 1 << 20
FILE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = ("record_id long, url string, record_type string, refers_to long, chunk_no int, last boolean, "
                "payload binary, payload_bytes long, payload_digest string")


def chunk_table(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per payload chunk of every page, with its record's type and reference.

    Of pages with equal payloads the one with the largest key is the response; the others revisit it
    and carry no payload. Payloads are compared by digest and length. Pages with null keys are
    responses. An empty or null payload has one empty chunk.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("record_id"), F.col(url).alias("url"), body.alias("_body"))
    rows = rows.withColumns({"_digest": F.sha1("_body"), "_bytes": F.octet_length("_body").cast("long")})
    firsts = rows.groupBy("_digest", "_bytes").agg(
        F.max("record_id").alias("_response"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    known = rows.join(firsts, ["_digest", "_bytes"], "left")
    revisit = F.coalesce(F.col("record_id") < F.col("_response"), F.lit(False))
    n_chunks = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("_bytes") / chunk_bytes))).cast("int")
    return known.select(
        "record_id", "url", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("_response")).alias("refers_to"), "_bytes", "_digest", n_chunks.alias("_n"),
        F.when(~revisit, F.col("_body")).alias("_body"), F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_no"),
    ).select("record_id", "url", "record_type", "refers_to", "_bytes", "_digest", "chunk_no",
             (F.col("chunk_no") == F.col("_n") - 1).alias("last"),
             F.expr(f"substring(_body, chunk_no * {chunk_bytes} + 1, {chunk_bytes})").alias("payload"))


def _head(row: dict) -> tuple[bytes, bytes]:
    """WARC and HTTP header of a record; both types of record carry the payload's length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['_bytes']}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(row["_digest"])).decode()
    revisit = row["record_type"] == "revisit"
    name = "" if row["record_id"] is None else row["record_id"]
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:record:{name}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(http) + (0 if revisit else row['_bytes'])}"]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + row["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:record:{row['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n", http


def write_archives(chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a chunk table as archives in `folder`; returns the written list of files (path, n_records).

    The chunks of a record must follow each other in order, as `chunk_table` makes them. A record whose
    chunks don't add up to its digest fails the task.
    """
    def task(batches):
        path = out = packer = digest = None
        n = 0

        def listed():
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if out is None:
                        (path, out), n = create(folder, ".warc.gz"), 0
                    packer, digest = zlib.compressobj(4, zlib.DEFLATED, 31), hashlib.sha1()
                    for part in _head(row):
                        out.write(packer.compress(part))
                payload = row["payload"] or b""
                digest.update(payload)
                out.write(packer.compress(payload))
                if row["last"]:
                    if row["record_type"] == "response" and digest.hexdigest() != row["_digest"]:
                        raise ValueError(f"record {row['record_id']}: chunks don't match the digest")
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    n += 1
                    if out.tell() >= file_bytes:
                        yield listed()
                        out = None
        if out is not None:
            yield listed()

    return materialize(chunks.mapInArrow(task, "path string, n_records long"))


class _Members:
    """The decompressed bytes of a file of gzip members, read a little at a time."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.packed, self.ready, self.unpacker = source, b"", b"", zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.unpacker.eof:
            self.packed, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
        self.packed = self.packed or self.unpacker.unconsumed_tail or self.source.read(1 << 18)
        if not self.packed:
            return False
        self.ready += self.unpacker.decompress(self.packed, 1 << 18)
        self.packed = self.unpacker.unconsumed_tail
        return True

    def until(self, end: bytes) -> bytes | None:
        """Bytes up to and with `end`; None at the end of the file."""
        while (at := self.ready.find(end)) < 0:
            if not self._more():
                if self.ready:
                    raise ValueError("the archive ends within a record")
                return None
        found, self.ready = self.ready[:at + len(end)], self.ready[at + len(end):]
        return found

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._more():
                raise ValueError("the archive ends within a record")
        found, self.ready = self.ready[:n], self.ready[n:]
        return found


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}


def read_records(source: pa.NativeFile, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunk rows of an archive; bytes and digest are those of the payload up to the chunk's end."""
    members = _Members(source)
    number = lambda text: int(n) if (n := (text or "").rpartition(":")[2].rstrip(">")) else None
    while (head := members.until(b"\r\n\r\n")) is not None:
        fields = _fields(head)
        http = members.until(b"\r\n\r\n")
        left = int(fields["content-length"]) - len(http)
        row = {"record_id": number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
               "record_type": fields["warc-type"], "refers_to": number(fields.get("warc-refers-to"))}
        if row["record_type"] == "revisit":
            members.take(left + 4)
            yield row | {"chunk_no": 0, "last": True, "payload": None,
                         "payload_bytes": int(_fields(http)["content-length"]),
                         "payload_digest": fields["warc-payload-digest"].partition(":")[2]}
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while True:
            part = members.take(min(left, chunk_bytes))
            digest.update(part)
            done, left = done + len(part), left - len(part)
            yield row | {"chunk_no": chunk, "last": not left, "payload": part, "payload_bytes": done,
                         "payload_digest": base64.b32encode(digest.digest()).decode()}
            chunk += 1
            if not left:
                break
        members.take(4)


def read_archives(files: DataFrame, with_payload: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the listed archives.

    The row marked `last` has the length and digest of the whole payload; a revisit has one row, with
    those of the payload it refers to. Without payloads only the last rows are returned.
    """
    names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    types = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in CHUNK_SCHEMA.split(", ")])

    def read(path):
        rows, size = [], 0
        with open_file(path) as source:
            for row in read_records(source, chunk_bytes):
                if not with_payload:
                    if not row["last"]:
                        continue
                    row["payload"] = None
                rows.append(row)
                size += 200 + len(row["payload"] or b"")
                if size >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, types)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, types)

    return read_files(files, read, CHUNK_SCHEMA).select(*names)


def archive_round_trip(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                       folder: str | None = None) -> DataFrame:
    """Write a record for every page and report each record as read back from the archives."""
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    files = write_archives(chunk_table(pages, key, url, html), folder)
    return read_archives(files, with_payload=False).select(
        F.col("record_id").alias(key), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
