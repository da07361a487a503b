"""WARC archives of web pages: a writer with deduplication and a sequential reader.

Each record is a gzip member of its own.  Pages with the same payload are
stored once, as the response with the smallest id; the others become revisit
records that refer to it.  The reader goes through an archive from front to
back with incremental decompression, takes as many bytes as Content-Length
says, and verifies payload digests.  Neither holds more than one record.

Files are opened through Arrow's file systems, so archives may lie in any store
that those reach from every executor.
"""

from __future__ import annotations

import base64
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import broadcast_if_small, read_table, stored
from probelens.session import scratch_path

# Payloads of at least so many bytes are stored once.
REVISIT_BYTES = 0
ARCHIVE_BYTES = 1_000_000_000
CHUNK_BYTES = 65_536
BATCH_BYTES, BATCH_ROWS = 8_000_000, 2_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_NO_ID = "urn:page-without-id:"
_KEPT_IN_HEADERS = "!#$%&'()*+,/:;=?@[]~"
_GZIP = 31  # zlib's window bits for gzip members

RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("digest_ok", pa.bool_())])


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _uri(page: str | None) -> str:
    return f"<{_ID}{urllib.parse.quote(page, safe='')}>" if page is not None else f"<{_NO_ID}{uuid.uuid4()}>"


def _record(page: str | None, url: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _uri(page), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}", "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = urllib.parse.quote(url, safe=_KEPT_IN_HEADERS)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, root: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
               revisit_bytes: int = REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` under ``root``; returns the archives' ``path`` and ``records``.

    A null payload is an empty one, and a null URL is left out.  Among equal
    payloads of at least ``revisit_bytes`` the smallest id is the response and
    the others revisit it; repeated rows of that id, and rows with a null id,
    are all responses.  Every
    task writes files with new names, and only those of tasks that succeeded
    are in the result, so files of failed attempts are never read.
    """
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    keys = pages.select(F.col(page_id).alias("id"), F.sha1(data).alias("sha"), F.octet_length(data).alias("bytes")
                        ).where(F.col("bytes") >= revisit_bytes)
    first = keys.groupBy("sha", "bytes").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(keys.join(first, ["sha", "bytes"]).where("id <> refers_to").select("id", "refers_to").distinct(),
                      "revisits")
    rows = (pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), data.alias("payload"))
            .join(broadcast_if_small(revisits), "id", "left")
            .select(F.col("id").cast("string"), "url", "payload", F.col("refers_to").cast("string")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pyarrow.fs.FileSystem.from_uri(root)
        out, name, written, size = None, "", 0, 0
        for batch in batches:
            for page, link, body, refers_to in zip(*batch.columns):
                if out is None:
                    store.create_dir(folder, recursive=True)
                    name, written, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                gzip = zlib.compressobj(wbits=_GZIP)
                record = _record(page.as_py(), link.as_py(), refers_to.as_py(), body.as_py(), date)
                member = gzip.compress(record) + gzip.flush()
                out.write(member)
                written, size = written + 1, size + len(member)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{root}/{name}"], "records": [written]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{root}/{name}"], "records": [written]})

    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


def header_fields(head: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields of a header block; field names in lower case."""
    first, *lines = head.decode().split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}


class MemberStream:
    """Decompressed bytes of a series of gzip members, read piece by piece."""

    def __init__(self, source):
        self.source, self.packed, self.plain, self.member = source, b"", bytearray(), None

    def next_member(self) -> bool:
        """Start the next record; False at the end of the archive."""
        self.packed = self.packed or self.source.read(CHUNK_BYTES)
        self.member = zlib.decompressobj(wbits=_GZIP)
        return bool(self.packed)

    def more(self) -> bool:
        """Decompress another chunk of the current member; False at its end."""
        if self.member.eof:
            return False
        self.packed = self.packed or self.source.read(CHUNK_BYTES)
        if not self.packed:
            raise ValueError("the archive ends inside a record")
        self.plain += self.member.decompress(self.packed)
        self.packed = self.member.unused_data
        return True

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self.more():
                raise ValueError("a record is shorter than its Content-Length")
        data = bytes(self.plain[:size])
        del self.plain[:size]
        return data

    def header(self) -> bytes:
        """Everything up to the next empty line, which is skipped."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError("a record has no end of its header")
        return self.take(end + 4)[:-4]

    def ended(self) -> bool:
        while not self.plain and self.more():
            pass
        return not self.plain


def read_archive(source) -> Iterator[dict]:
    """Records of an open archive in order, as rows of RECORDS."""
    def page(uri: str | None) -> str | None:
        return None if uri is None or uri.startswith(f"<{_NO_ID}") else urllib.parse.unquote(uri.strip("<>").removeprefix(_ID))

    stream = MemberStream(source)
    while stream.next_member():
        version, head = header_fields(stream.header())
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        block = stream.take(int(head["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        if stream.take(4) != b"\r\n\r\n" or not stream.ended():
            raise ValueError("a record is longer than its Content-Length")
        stored_here = head["warc-type"] == "response"
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        own = sha1_base32(payload) if stored_here else digest
        # A response is verified by its payload, any other record by the digest of what it holds.
        intact = own == digest if stored_here else head.get("warc-block-digest") == f"sha1:{sha1_base32(block)}"
        yield {"record_id": page(head["warc-record-id"]), "record_type": head["warc-type"],
               "target_uri": head.get("warc-target-uri"), "refers_to": page(head.get("warc-refers-to")),
               "payload": payload if stored_here else None,
               "payload_bytes": len(payload) if stored_here else int(header_fields(http)[1]["content-length"]),
               "payload_digest": own, "digest_ok": intact}


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives whose ``path`` the rows of ``archives`` give.

    record_id and refers_to are page ids as text.  A revisit has no payload,
    and its size and digest are those of the page it refers to.  digest_ok says
    whether a payload, or what a revisit holds instead, matches its digest.  A cut or malformed record is an
    error.  ``payloads=False`` leaves the payload column null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as source:
                    for record in read_archive(source):
                        rows.append(record if payloads else record | {"payload": None})
                        size += len(rows[-1]["payload"] or b"")
                        if size >= BATCH_BYTES or len(rows) == BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    tasks = max(1, min(archives.count(), 10_000))
    return archives.select("path").repartition(tasks).mapInArrow(
        read, "record_id string, record_type string, target_uri string, refers_to string, payload binary, "
              "payload_bytes long, payload_digest string, digest_ok boolean")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new scratch folder and report each page as read back."""
    pages = read_table(spark, tables_dir, "pages")
    archives = write_warc(pages, scratch_path(spark, "warc"))
    return read_warc(archives, payloads=False).select(
        F.col("record_id").cast(pages.schema["page_id"].dataType).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"), "digest_ok")
