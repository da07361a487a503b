"""Packet-capture files as DataFrames.

Capture files arrive as rows of ``(path, modification_time, length, content)``,
exactly what Spark's ``binaryFile`` source yields, whether read in batch, as a
stream of landing files, or from a table holding such rows.  A classic pcap
file has no sync markers, so one file is split by one task: parallelism comes
from the number of files (sensors rotate them).  The record walk runs in
``mapInArrow`` and yields bounded Arrow batches; every later step (radiotap,
802.11, SSID) is a column expression on the JVM side.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The record splitter runs in Python tasks; ship this module's code with the
# tasks so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Classic pcap magic numbers as they appear in the first four bytes of a file:
# byte order of the header fields and resolution of the sub-second field.
PCAP_MAGIC = {
    b"\xd4\xc3\xb2\xa1": ("little", "us"),
    b"\xa1\xb2\xc3\xd4": ("big", "us"),
    b"\x4d\x3c\xb2\xa1": ("little", "ns"),
    b"\xa1\xb2\x3c\x4d": ("big", "ns"),
}
PCAP_HEADER_LEN = 24
RECORD_HEADER_LEN = 16
LINKTYPE_RADIOTAP = 127

# Records and bytes per emitted Arrow batch: bound executor memory whatever the file size.
RECORDS_PER_BATCH = 8192
BYTES_PER_BATCH = 16_000_000

CAPTURE_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PACKET_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("packet_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

FILE_CHECK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("byte_order", T.StringType()),
    T.StructField("precision", T.StringType()),
    T.StructField("link_type", T.IntegerType()),
    T.StructField("usable", T.BooleanType()),
    T.StructField("records", T.LongType()),
    T.StructField("truncated", T.BooleanType()),
])

# Packets plus the fixed-offset header bytes the record walk already has in
# hand: radiotap length (bytes 3-4, little-endian), first frame-control byte,
# and id and length of the first tagged element.  NULL where the packet ends
# first.  Later steps then filter on integers instead of parsing bytes.
DECODED_PACKET_SCHEMA = T.StructType(PACKET_SCHEMA.fields + [
    T.StructField("radiotap_len", T.IntegerType()),
    T.StructField("fc0", T.IntegerType()),
    T.StructField("ie_id", T.IntegerType()),
    T.StructField("ie_len", T.IntegerType()),
])

_ARROW_PACKETS = pa.schema([
    ("file", pa.string()),
    ("packet_no", pa.int64()),
    ("ts", pa.timestamp("us", tz="UTC")),
    ("data", pa.binary()),
    ("radiotap_len", pa.int32()),
    ("fc0", pa.int32()),
    ("ie_id", pa.int32()),
    ("ie_len", pa.int32()),
])
# Offset of the first tagged element after the radiotap header (24-byte 802.11 header).
_FIRST_ELEMENT = 24

_ARROW_CHECK = pa.schema([
    ("path", pa.string()),
    ("byte_order", pa.string()),
    ("precision", pa.string()),
    ("link_type", pa.int32()),
    ("usable", pa.bool_()),
    ("records", pa.int64()),
    ("truncated", pa.bool_()),
])


def parse_header(buf: bytes) -> tuple[str | None, str | None, int | None]:
    """(byte_order, precision, link_type) of a pcap header; Nones if not pcap."""
    order, precision = PCAP_MAGIC.get(bytes(buf[:4]), (None, None))
    if order is None or len(buf) < PCAP_HEADER_LEN:
        return order, precision, None
    fmt = "<I" if order == "little" else ">I"
    (link,) = struct.unpack_from(fmt, buf, 20)
    return order, precision, link


def _record_starts(buf: bytes, order: str, limit: int) -> Iterator[list[int]]:
    """Offsets of complete record headers, in chunks of at most ``limit``.

    The only sequential step: each record's position depends on the length of
    the one before it.  Everything else is gathered with numpy per chunk.
    """
    length = struct.Struct("<I" if order == "little" else ">I").unpack_from
    pos, end, chunk = PCAP_HEADER_LEN, len(buf), []
    while pos + RECORD_HEADER_LEN <= end:
        nxt = pos + RECORD_HEADER_LEN + length(buf, pos + 8)[0]
        if nxt > end:
            break
        chunk.append(pos)
        if len(chunk) == limit or nxt - chunk[0] >= BYTES_PER_BATCH:
            yield chunk
            chunk = []
        pos = nxt
    if chunk:
        yield chunk


def _byte_at(arr: np.ndarray, at: np.ndarray, valid: np.ndarray) -> pa.Array:
    """arr[at] where valid, NULL elsewhere."""
    safe = np.where(valid, at, 0)
    return pa.array(arr[safe].astype(np.int32), mask=~valid, type=pa.int32())


def _packets(path: str, arr: np.ndarray, starts: list[int], order: str, precision: str,
             first_no: int) -> pa.RecordBatch:
    heads = np.asarray(starts, dtype=np.int64)
    n = len(heads)
    fields = arr[heads[:, None] + np.arange(RECORD_HEADER_LEN)].view("<u4" if order == "little" else ">u4")
    ts_sec, ts_sub, incl = (fields[:, i].astype(np.int64) for i in range(3))
    micros = ts_sec * 1_000_000 + (ts_sub // 1000 if precision == "ns" else ts_sub)
    data_at = heads + RECORD_HEADER_LEN
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(incl, out=offsets[1:])
    span = arr[heads[0]:data_at[-1] + incl[-1]]  # the records lie side by side
    is_data = np.ones(len(span), bool)
    is_data[heads[:, None] - heads[0] + np.arange(RECORD_HEADER_LEN)] = False
    values = span[is_data]
    data = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32)),
                                                  pa.py_buffer(values)])
    has_rt = incl >= 4
    rt = np.where(has_rt, arr[np.where(has_rt, data_at + 2, 0)].astype(np.int64)
                  + arr[np.where(has_rt, data_at + 3, 0)].astype(np.int64) * 256, 0)
    ie = rt + _FIRST_ELEMENT
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n, path, dtype=object), pa.string()),
        pa.array(np.arange(first_no, first_no + n, dtype=np.int64)),
        pa.array(micros).cast(pa.timestamp("us", tz="UTC")),
        data,
        pa.array(rt.astype(np.int32), mask=~has_rt, type=pa.int32()),
        _byte_at(arr, data_at + rt, has_rt & (incl > rt)),
        _byte_at(arr, data_at + ie, has_rt & (incl > ie)),
        _byte_at(arr, data_at + ie + 1, has_rt & (incl > ie + 1)),
    ], schema=_ARROW_PACKETS)


def _packet_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: capture-file rows -> packet rows, in bounded batches."""
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            buf = contents[i].as_py() or b""
            order, precision, link = parse_header(buf)
            if link != LINKTYPE_RADIOTAP:
                continue
            arr = np.frombuffer(buf, dtype=np.uint8)
            first_no = 1
            for starts in _record_starts(buf, order, RECORDS_PER_BATCH):
                yield _packets(path, arr, starts, order, precision, first_no)
                first_no += len(starts)


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: one header/record summary row per capture file."""
    for batch in batches:
        rows = {name: [] for name in _ARROW_CHECK.names}
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            buf = contents[i].as_py() or b""
            order, precision, link = parse_header(buf)
            records = truncated = None
            if order is not None:
                if len(buf) < PCAP_HEADER_LEN:
                    records, truncated = 0, len(buf) > 0
                else:
                    records, end = 0, PCAP_HEADER_LEN
                    length = struct.Struct("<I" if order == "little" else ">I").unpack_from
                    for starts in _record_starts(buf, order, RECORDS_PER_BATCH):
                        records += len(starts)
                        end = starts[-1] + RECORD_HEADER_LEN + length(buf, starts[-1] + 8)[0]
                    truncated = end < len(buf)
            rows["path"].append(path)
            rows["byte_order"].append(order)
            rows["precision"].append(precision)
            rows["link_type"].append(link)
            rows["usable"].append(order is not None and link == LINKTYPE_RADIOTAP)
            rows["records"].append(records)
            rows["truncated"].append(truncated)
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_CHECK)


def read_capture_files(spark: SparkSession, path: str | list[str], stream: bool = False,
                       glob: str | None = None, recursive: bool = True,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture files under ``path`` as binaryFile rows, batch or stream.

    No name filter by default: rotated files end in ``.pcapN``, which ``*.pcap``
    would miss, and non-capture files are rejected by their header instead.
    Spark's file scan skips zero-length files, so an empty file yields no row.
    A batch read takes one path or a list; a stream watches one folder.
    """
    if stream and not isinstance(path, str):
        raise ValueError("a capture file stream watches a single folder")
    reader = spark.readStream if stream else spark.read
    reader = reader.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if stream:
        reader = reader.schema(BINARY_FILE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumnRenamed("modificationTime", "modification_time")


def spread_files(capture_files: DataFrame) -> DataFrame:
    """Give each task its own capture files when the scan has too few partitions.

    A table of capture files stored in a few large row groups is read by a few
    tasks, and one task decodes every file of its row group in sequence.  When
    the scan yields fewer partitions than the cluster's default parallelism,
    the rows are spread by path; that shuffle moves at most those few row
    groups.  A scan that already has enough partitions (any large table, or a
    binaryFile listing, which splits per file) is returned unchanged.
    """
    try:
        parallelism = capture_files.sparkSession.sparkContext.defaultParallelism
        partitions = capture_files.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (e.g. remote clients) keep the scan as it is.
        return capture_files
    if partitions >= parallelism:
        return capture_files
    return capture_files.repartition(parallelism, "path")


def split_packets(capture_files: DataFrame, header_fields: bool = False) -> DataFrame:
    """One row per complete record of every usable capture file.

    Columns ``file, packet_no, ts, data``; packet_no counts from 1 within the
    file, ts is microseconds (nanosecond files are truncated), data is exactly
    the captured bytes.  Unusable files and a cut final record give no rows.
    ``header_fields`` adds the columns of DECODED_PACKET_SCHEMA.
    """
    packets = capture_files.select("path", "content").mapInArrow(_packet_batches, DECODED_PACKET_SCHEMA)
    return packets if header_fields else packets.select(*PACKET_SCHEMA.fieldNames())


def check_files(capture_files: DataFrame) -> DataFrame:
    """Header and record summary of every capture file (see FILE_CHECK_SCHEMA)."""
    return capture_files.select("path", "content").mapInArrow(_check_batches, FILE_CHECK_SCHEMA)
