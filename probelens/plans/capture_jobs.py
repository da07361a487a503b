"""Batch jobs over the capture files (``capture_files`` and ``mac_vendors``)."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.operators import ingest as ing
from probelens.operators import metrics as m
from probelens.operators import networks as n
from probelens.operators import sensors as s
from probelens.operators import timeline as tl
from probelens.operators.lookup import with_vendor
from probelens.operators.messages import to_quoted_messages
from probelens.operators.visits import transmissions
from probelens.plans import tables as t
from probelens.session import checkpoint_root, scratch_path
from probelens.sinks import publish_in_order
from probelens.sources.captures import check_files, split_packets
from probelens.sources.probes_table import read_probes
from probelens.streaming.ingest import ingest_to_tables


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per complete record of every usable capture file."""
    return split_packets(t.capture_files(spark, tables_dir))


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.decode_frames(split_packets(t.capture_files(spark, tables_dir), header_fields=True))


def decode_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets with radiotap length and 802.11 frame type and subtype."""
    return _frames(spark, tables_dir).select(*ing.FRAME_COLUMNS)


def probe_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe-request frames with a complete 802.11 header."""
    return ing.probe_frames(_frames(spark, tables_dir)).select(*ing.FRAME_COLUMNS)


def extract_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAC and strictly UTF-8 SSID of every probe frame (NULL when undecodable)."""
    return ing.extract_probes(ing.probe_frames(_frames(spark, tables_dir)))


def extract_probes_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As extract_probes, but any byte of 0x80 or above makes the SSID NULL."""
    return ing.extract_probes(ing.probe_frames(_frames(spark, tables_dir)), charset="ascii")


def rejected_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe frames whose SSID is unusable, with the reason, for quarantine."""
    return ing.rejected_probes(ing.probe_frames(_frames(spark, tables_dir)))


def capture_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every file with the probes and rejects ingestion takes from it."""
    files = t.capture_files(spark, tables_dir)
    extracted = ing.extract_probes(ing.probe_frames_of(files))
    per_file = extracted.groupBy("file").agg(
        F.count_if(F.col("ssid").isNotNull()).cast("long").alias("probes"),
        F.count_if(F.col("ssid").isNull()).cast("long").alias("rejected"))
    report = check_files(files)
    return (report.join(per_file, report["path"] == per_file["file"], "left")
            .select("path", "byte_order", "precision", "link_type", "usable", "records", "truncated",
                    F.coalesce("probes", F.lit(0)).cast("long").alias("probes"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected")))


def ingest_captures(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest every capture file and return the stored probes.

    Writes the tables of valid probes by date, of rejected probes and of file
    checks under ``root``, by default a new folder in the shared scratch space.
    """
    root = root or scratch_path(spark, "ingest")
    ingest_to_tables(t.capture_files(spark, tables_dir), t.vendors(spark, tables_dir), root)
    return read_probes(spark, root)


def merge_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe transmissions of all captures, each once however many files hold it or retries repeat it."""
    sent = transmissions(ing.sequenced_probes(t.capture_files(spark, tables_dir)))
    return with_vendor(sent, t.vendors(spark, tables_dir)).select("ts", "mac", "ssid", "sequence", "vendor", "copies", "files")


def capture_clock_offsets(spark: SparkSession, tables_dir: str, max_offset: datetime.timedelta = s.MAX_OFFSET) -> DataFrame:
    """How far the clocks of capture files disagree, from the probes that two files both hold."""
    return s.clock_offsets(ing.sequenced_probes(t.capture_files(spark, tables_dir)), max_offset)


def sensor_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames, probes, rejects, clock steps and longest silence of each sensor and day."""
    return s.sensor_health(t.capture_files(spark, tables_dir))


def visitors_and_passers(spark: SparkSession, tables_dir: str, inside: int = s.INSIDE_DBM) -> DataFrame:
    """Devices inside and outside on each day, told apart by signal strength."""
    return s.visitors_and_passers(ing.heard_probes(t.capture_files(spark, tables_dir)), inside)


def access_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access points heard in the captures, and how many devices ask for their networks."""
    checkpoint_root(spark)
    return s.access_points(t.capture_files(spark, tables_dir))


def offline_vendor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per vendor from the captures."""
    return m.devices_per_vendor(t.capture_probes(spark, tables_dir))


def offline_ssid_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks at ranks 2 to 5 by probe requests in the captures."""
    return m.top_ssids(t.capture_probes_without_vendor(spark, tables_dir), k=4, skip=1)


def ssid_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe requests per network in the captures, BROADCAST as one group."""
    return m.ssid_popularity(t.capture_probes_without_vendor(spark, tables_dir))


def vendor_buckets(spark: SparkSession, tables_dir: str,
                   named: Sequence[str] = m.NAMED_VENDORS) -> DataFrame:
    """Devices per named vendor, every other vendor totalled as Others."""
    return m.vendor_buckets(t.capture_probes(spark, tables_dir), named)


def others_running_total(spark: SparkSession, tables_dir: str,
                         named: Sequence[str] = m.NAMED_VENDORS) -> DataFrame:
    """Running total of devices over the vendors outside the named list."""
    return m.others_running_total(t.capture_probes(spark, tables_dir), named)


def preferred_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's directed networks in arrival order, repeats kept."""
    return n.preferred_networks(t.capture_probes_without_vendor(spark, tables_dir))


def device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's (ts, ssid, vendor) events in arrival order."""
    return n.device_history(t.capture_probes(spark, tables_dir))


def ssid_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each network's (ts, mac) events in arrival order."""
    return n.ssid_history(t.capture_probes_without_vendor(spark, tables_dir))


def preferred_networks_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's directed networks in arrival order, one row for each capture file that holds any."""
    return n.preferred_networks(t.capture_probes_without_vendor(spark, tables_dir), per_file=True)


def device_history_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's (ts, ssid, vendor) events in arrival order, one row for each capture file that holds any."""
    return n.device_history(t.capture_probes(spark, tables_dir), per_file=True)


def ssid_history_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each network's (ts, mac) events in arrival order, one row for each capture file that holds any."""
    return n.ssid_history(t.capture_probes_without_vendor(spark, tables_dir), per_file=True)


def first_per_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first probe to arrive at each distinct timestamp."""
    return tl.first_per_timestamp(t.capture_probes(spark, tables_dir))


def interarrival_gaps(spark: SparkSession, tables_dir: str, speed: float = 1.0) -> DataFrame:
    """Seconds from each distinct timestamp to the next, divided by speed."""
    return tl.interarrival_gaps(t.capture_probes_without_vendor(spark, tables_dir), speed)


def chronological_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every capture probe numbered by time, then file, then packet number."""
    return tl.chronological(t.capture_probes(spark, tables_dir))


def _publish(messages: DataFrame, servers: str | None, topic: str, topic_partitions: int) -> DataFrame:
    if servers:
        publish_in_order(messages, servers, topic, topic_partitions)
    return messages


def publish_capture_probes(spark: SparkSession, tables_dir: str, servers: str | None = None,
                           topic: str = "wifi.probes", topic_partitions: int = 8) -> DataFrame:
    """Unquoted messages of every capture probe, numbered in replay order; published if ``servers`` are given."""
    return _publish(tl.replay_messages(t.capture_probes(spark, tables_dir)), servers, topic, topic_partitions)


def publish_first_per_timestamp(spark: SparkSession, tables_dir: str, servers: str | None = None,
                                topic: str = "wifi.probes", topic_partitions: int = 8) -> DataFrame:
    """Messages of the first probe of each timestamp, numbered by time; published if ``servers`` are given."""
    return _publish(tl.replay_first_messages(t.capture_probes(spark, tables_dir)), servers, topic, topic_partitions)


def probes_to_quoted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted CSV messages of every capture probe, safe for any SSID."""
    return to_quoted_messages(t.capture_probes(spark, tables_dir), keep=("file", "packet_no"))
