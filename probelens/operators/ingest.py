"""Capture ingestion: packets -> frames -> probe requests -> probes table.

Each stage is a projection or filter over column expressions, so the whole
chain after the record splitter runs in one codegen stage with no shuffle, and
the vendor lookup adds only broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelens.functions import frames as fr
from probelens.operators.lookup import with_vendor
from probelens.sources.captures import split_packets

WILDCARD = "BROADCAST"
PROBE_COLUMNS = ["file", "packet_no", "ts", "ssid", "vendor", "mac"]
PROBE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("packet_no", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("ssid", T.StringType()),
    T.StructField("vendor", T.StringType()), T.StructField("mac", T.StringType()),
])


FRAME_COLUMNS = ["file", "packet_no", "ts", "data", "radiotap_len", "frame_type", "frame_subtype"]


def decode_frames(packets: DataFrame) -> DataFrame:
    """Add radiotap_len, frame_type and frame_subtype; drop packets too short.

    A packet needs its radiotap length field and the first frame-control byte
    (``L + 2`` bytes) to be decoded at all.  When the packets carry the header
    bytes read by the record splitter (``radiotap_len``, ``fc0``), those are
    used; otherwise the bytes are read here with column expressions.
    """
    if "fc0" in packets.columns:
        rt, fc = F.col("radiotap_len"), F.col("fc0")
    else:
        rt = fr.radiotap_len(F.col("data"))
        fc = fr.byte_at(F.col("data"), F.col("radiotap_len") + 1)
    return (packets
            .where(F.length("data") >= 4)
            .withColumn("radiotap_len", rt)
            .where(F.length("data") >= F.col("radiotap_len") + 2)
            .withColumn("frame_type", fr.frame_type(fc))
            .withColumn("frame_subtype", fr.frame_subtype(fc)))


def probe_frames(frames: DataFrame) -> DataFrame:
    """Keep probe requests (management type, subtype 4) with a full 24-byte header."""
    return frames.where(
        (F.col("frame_type") == fr.FRAME_TYPE_MANAGEMENT)
        & (F.col("frame_subtype") == fr.SUBTYPE_PROBE_REQUEST)
        & (F.length("data") >= F.col("radiotap_len") + fr.MGMT_HEADER_LEN))


def _element(frames: DataFrame):
    """(id, length) of the first element: splitter columns when present."""
    if "ie_id" in frames.columns:
        return F.col("ie_id"), F.col("ie_len")
    return None


def extract_probes(probe_frames_df: DataFrame, charset: str = "utf-8", keep: tuple[str, ...] = ()) -> DataFrame:
    """MAC (addr2) and first-element SSID of every probe frame.

    ssid is NULL when the first element is missing, not an SSID, cut short, or
    not decodable in ``charset``; it is never relabelled here.
    """
    data, rt = F.col("data"), F.col("radiotap_len")
    return probe_frames_df.select(
        "file", "packet_no", "ts",
        fr.source_mac(data, rt).alias("mac"),
        fr.ssid_text(data, rt, charset, _element(probe_frames_df)).alias("ssid"), *keep)


def rejected_probes(probe_frames_df: DataFrame) -> DataFrame:
    """Probe frames whose SSID is unusable, with the reason (quarantine rows)."""
    data, rt = F.col("data"), F.col("radiotap_len")
    return (probe_frames_df
            .select("file", "packet_no", "ts",
                    fr.source_mac(data, rt).alias("mac"),
                    fr.ssid_reject_reason(data, rt, _element(probe_frames_df)).alias("reason"))
            .where(F.col("reason").isNotNull()))


def split_invalid(probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with an SSID, rows without one)."""
    return probes.where(F.col("ssid").isNotNull()), probes.where(F.col("ssid").isNull())


def label_wildcards(probes: DataFrame) -> DataFrame:
    """An empty SSID is a wildcard probe: label it ``BROADCAST``."""
    return probes.withColumn(
        "ssid", F.when(F.col("ssid") == "", F.lit(WILDCARD)).otherwise(F.col("ssid")))


def probe_frames_of(capture_files: DataFrame) -> DataFrame:
    """capture files -> probe-request frames, the shared front of ingestion."""
    return split_packets(capture_files, header_fields=True).transform(decode_frames).transform(probe_frames)


def decoded_probes(capture_files: DataFrame, charset: str = "utf-8") -> DataFrame:
    """capture files -> valid probes ``file, packet_no, ts, ssid, mac``, without vendors.

    For jobs that never read the vendor, this skips the registry lookup.
    """
    valid, _ = split_invalid(extract_probes(probe_frames_of(capture_files), charset))
    return label_wildcards(valid).select("file", "packet_no", "ts", "ssid", "mac")


def sequenced_probes(capture_files: DataFrame) -> DataFrame:
    """capture files -> valid probes with their 802.11 ``sequence`` number, without vendors."""
    frames = probe_frames_of(capture_files)
    frames = frames.withColumn("sequence", fr.sequence_number(F.col("data"), F.col("radiotap_len")))
    valid, _ = split_invalid(extract_probes(frames, keep=("sequence",)))
    return label_wildcards(valid)


def heard_probes(capture_files: DataFrame) -> DataFrame:
    """capture files -> valid probes with the ``signal`` they were heard at in dBm, without vendors."""
    frames = probe_frames_of(capture_files)
    frames = frames.withColumn("signal", fr.antenna_signal(F.col("data"), F.col("radiotap_len")))
    valid, _ = split_invalid(extract_probes(frames, keep=("signal",)))
    return label_wildcards(valid)


def ingest_probes(capture_files: DataFrame, vendors: DataFrame, charset: str = "utf-8") -> DataFrame:
    """capture files -> typed probes ``file, packet_no, ts, ssid, vendor, mac``.

    Undecodable probes are left out (see :func:`rejected_probes`); repeats stay.
    """
    return with_vendor(decoded_probes(capture_files, charset), vendors).select(*PROBE_COLUMNS)
