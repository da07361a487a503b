"""Who asked for which network: device and network lists, histories, overlaps.

Arrival order of captured probes is ``(file, packet_no)``.  Histories are built
in two levels: first one chunk per (key, file), sorted by packet_no, which
splits a hot key (the wildcard label, a loud device) across many tasks; then
the chunks of a key are ordered by file and concatenated.  ``per_file=True``
stops after the first level and returns the chunks, which stay bounded by the
size of one capture file however much data a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.operators.metrics import by_kind


def devices_for_ssid(probes: DataFrame, ssid: str) -> DataFrame:
    """Distinct devices (a NULL mac included once) that asked for ``ssid``."""
    return probes.where(F.col("ssid") == F.lit(ssid)).select("mac").distinct()


def ssids_for_device(probes: DataFrame, mac: str) -> DataFrame:
    """Distinct non-null networks one device asked for, BROADCAST included."""
    return (probes.where((F.col("mac") == F.lit(mac)) & F.col("ssid").isNotNull())
            .select("ssid").distinct())


def _shared(probes: DataFrame, mac_a: str, mac_b: str) -> DataFrame:
    # One aggregation with two flags instead of intersecting two distinct sets:
    # a single shuffle on ssid, after map-side combining, and mac_a == mac_b works.
    pair = probes.where(F.col("mac").isin(mac_a, mac_b) & F.col("ssid").isNotNull())
    return (pair.groupBy("ssid")
            .agg(F.bool_or(F.col("mac") == F.lit(mac_a)).alias("_a"),
                 F.bool_or(F.col("mac") == F.lit(mac_b)).alias("_b"))
            .where(F.col("_a") & F.col("_b"))
            .select("ssid"))


def common_ssids(probes: DataFrame, mac_a: str, mac_b: str) -> DataFrame:
    """Networks both devices asked for, ascending."""
    return _shared(probes, mac_a, mac_b).orderBy("ssid")


def common_ssid_count(probes: DataFrame, mac_a: str, mac_b: str) -> DataFrame:
    """Number of networks both devices asked for (0 when either is absent)."""
    return _shared(probes, mac_a, mac_b).agg(F.count(F.lit(1)).cast("long").alias("shared"))


def _history(probes: DataFrame, key: str, fields: list[str], per_file: bool) -> DataFrame:
    item = F.struct(F.col("packet_no").alias("_no"), *[F.col(f) for f in fields])
    chunks = (probes.groupBy(key, "file")
              .agg(F.array_sort(F.collect_list(item)).alias("_items"))
              .withColumn("events", F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])))
              .drop("_items"))
    if per_file:
        return chunks.select(key, "file", "events")
    return (chunks.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("file", "events"))).alias("_chunks"))
            .select(key, F.flatten(F.transform("_chunks", lambda c: c["events"])).alias("events")))


def preferred_networks(probes: DataFrame, per_file: bool = False) -> DataFrame:
    """Each device's directed networks in arrival order, repeats kept."""
    hist = _history(by_kind(probes, "directed"), "mac", ["ssid"], per_file)
    return hist.withColumn("ssids", F.transform("events", lambda e: e["ssid"])).drop("events")


def device_history(probes: DataFrame, per_file: bool = False) -> DataFrame:
    """Every (ts, ssid, vendor) of each device, in arrival order."""
    return _history(probes, "mac", ["ts", "ssid", "vendor"], per_file)


def ssid_history(probes: DataFrame, per_file: bool = False) -> DataFrame:
    """Every (ts, mac) that asked for each network, in arrival order."""
    return _history(probes, "ssid", ["ts", "mac"], per_file)
