"""The running dashboard queries over the probe topic, as streaming jobs.

Each job is a stream of parsed probes turned into a running result with the
same operators the batch jobs use.  As a rule nothing expires and there is no
watermark: late probes always count, as the dashboard defines its totals.  Distinct
counts use HyperLogLog++ (fixed-size state); exact per-key counts keep their
deduplication state in the state store (RocksDB by default in this package).
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probelens.operators import metrics as m
from probelens.operators.ingest import WILDCARD
from probelens.operators.messages import PARSED_COLUMNS
from probelens.operators.visits import VISIT_GAP, occupancy, visit_slots, visits_of
from probelens.sinks import fixed_payload, keyed_payload, post_payloads, print_result
from probelens.streaming.runner import start_query

Sender = Callable[[Iterable[str]], None]


@dataclass(frozen=True)
class StreamJob:
    """How one running query is built, stored, shown and delivered."""

    build: Callable[[DataFrame], DataFrame]
    mode: str
    schema: T.StructType
    transform: Callable[[DataFrame], DataFrame] | None = None
    payload: Callable[[DataFrame], DataFrame] | None = None
    console: bool = False
    # Update mode: the columns identifying a result row across micro-batches.
    key: tuple[str, ...] = ()


def _long(name: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType())])


def running_total_probes(rsd: float = m.DEFAULT_RSD) -> StreamJob:
    return StreamJob(lambda p: m.total_probes(p, exact=False, rsd=rsd), "complete", _long("probes"),
                     payload=lambda r: fixed_payload(r, "TotalProbes", "probes"))


def running_directed_probes(rsd: float = m.DEFAULT_RSD) -> StreamJob:
    return StreamJob(lambda p: m.directed_probes(p, exact=False, rsd=rsd), "complete",
                     _long("probes"), console=True)


def running_wildcard_probes(rsd: float = m.DEFAULT_RSD) -> StreamJob:
    return StreamJob(lambda p: m.wildcard_probes(p, exact=False, rsd=rsd), "complete", _long("probes"),
                     payload=lambda r: fixed_payload(r, "count", "probes"))


def running_distinct_devices(rsd: float = m.DEFAULT_RSD) -> StreamJob:
    return StreamJob(lambda p: m.distinct_devices(p, exact=False, rsd=rsd), "complete", _long("devices"),
                     payload=lambda r: fixed_payload(r, "TotalDeMacs", "devices"))


def running_distinct_ssids(rsd: float = m.DEFAULT_RSD) -> StreamJob:
    return StreamJob(lambda p: m.distinct_ssids(p, exact=False, rsd=rsd), "complete", _long("ssids"),
                     payload=lambda r: fixed_payload(r, "TotalDeSsid", "ssids"))


def running_distinct_vendors(rsd: float = m.DEFAULT_RSD) -> StreamJob:
    return StreamJob(lambda p: m.distinct_vendors(p, exact=False, rsd=rsd), "complete",
                     _long("vendors"), console=True)


_VENDOR_DEVICES = T.StructType([T.StructField("vendor", T.StringType()),
                                T.StructField("devices", T.LongType())])
_VENDOR_PROBES = T.StructType([T.StructField("vendor", T.StringType()),
                               T.StructField("probes", T.LongType())])


def running_devices_per_vendor() -> StreamJob:
    """Deduplicate (vendor, mac) across batches, then count per vendor."""
    return StreamJob(m.devices_per_vendor, "complete", _VENDOR_DEVICES,
                     payload=lambda r: keyed_payload(r, "vendor", "devices"))


def running_directed_per_vendor() -> StreamJob:
    return StreamJob(m.directed_per_vendor, "complete", _VENDOR_PROBES,
                     payload=lambda r: keyed_payload(r, "vendor", "probes"))


def running_vendor_ranking() -> StreamJob:
    """Devices per vendor, ranked in each micro-batch (ranking is a batch step)."""
    schema = T.StructType([T.StructField("rank", T.IntegerType()), *_VENDOR_DEVICES.fields])
    return StreamJob(m.devices_per_vendor, "complete", schema, transform=m.rank_vendors, console=True)


def running_devices_for_ssid(ssid: str) -> StreamJob:
    """Devices that asked for ``ssid``; the per-device aggregate keeps complete mode."""
    def build(p: DataFrame) -> DataFrame:
        return m.by_key(p, ssid=ssid).groupBy("mac").agg(F.count(F.lit(1)).alias("_n"))
    return StreamJob(build, "complete", T.StructType([T.StructField("mac", T.StringType())]),
                     transform=lambda b: b.select("mac"), console=True)


def running_common_ssids(mac_a: str, mac_b: str) -> StreamJob:
    """Each network both devices asked for, appended once when the second asks.

    Both sides are deduplicated by ssid, so the inner stream-stream join emits
    each shared network exactly once, whichever device asked first.
    """
    def build(p: DataFrame) -> DataFrame:
        named = p.where(F.col("ssid").isNotNull())
        a = named.where(F.col("mac") == F.lit(mac_a)).select("ssid").dropDuplicates(["ssid"])
        b = (named.where(F.col("mac") == F.lit(mac_b)).select(F.col("ssid").alias("_ssid_b"))
             .dropDuplicates(["_ssid_b"]))
        return a.join(b, F.col("ssid") == F.col("_ssid_b")).select("ssid")
    return StreamJob(build, "append", T.StructType([T.StructField("ssid", T.StringType())]), console=True)


_PARSED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("ssid", T.StringType()), T.StructField("vendor", T.StringType()),
    T.StructField("mac", T.StringType()),
])


_HOURLY = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("rows", T.LongType()),
                        T.StructField("probes", T.LongType()), T.StructField("devices", T.LongType()),
                        T.StructField("ssids", T.LongType())])


def running_probes_per_hour(watermark: str | None = None, rsd: float = m.DEFAULT_RSD) -> StreamJob:
    """Hourly event-time windows, updated as probes arrive.

    Late probes always count, and the state is one row for each hour.  With a
    ``watermark``, a window is final once the latest event time seen minus the
    watermark passes its end, and later probes are dropped.  rows is exact; probes,
    devices and networks are HyperLogLog++ estimates, since exact distinct
    counts are not available on streams.
    """
    def build(p: DataFrame) -> DataFrame:
        timed = p.where(F.col("ts").isNotNull())
        return ((timed.withWatermark("ts", watermark) if watermark else timed).groupBy(F.window("ts", "1 hour"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.approx_count_distinct("ts", rsd).alias("probes"),
                     F.approx_count_distinct("mac", rsd).alias("devices"),
                     F.approx_count_distinct("ssid", rsd).alias("ssids"))
                .select(F.col("window.start").alias("hour"), "rows", "probes", "devices", "ssids"))
    return StreamJob(build, "update", _HOURLY, key=("hour",))


_VISITS = T.StructType([T.StructField("mac", T.StringType()), T.StructField("visit_start", T.TimestampType()),
                        T.StructField("visit_end", T.TimestampType()), T.StructField("probes", T.LongType()),
                        T.StructField("networks", T.LongType())])


def running_device_visits(gap: datetime.timedelta = VISIT_GAP) -> StreamJob:
    """Visits of every device, right in whatever order probes arrive.

    The state is one row for each device, slot and network.  Each micro-batch
    joins the slots into visits anew, so a late probe can also merge two.
    """
    return StreamJob(lambda p: visit_slots(p, gap), "complete", _VISITS, transform=lambda b: visits_of(b, gap))


_OCCUPANCY = T.StructType([T.StructField("slot", T.TimestampType()), T.StructField("devices", T.LongType()),
                           T.StructField("arrivals", T.LongType()), T.StructField("departures", T.LongType())])


def running_occupancy(gap: datetime.timedelta = VISIT_GAP) -> StreamJob:
    """Devices present, arriving and leaving in each quarter of an hour, corrected by late probes."""
    return StreamJob(lambda p: visit_slots(p, gap), "complete", _OCCUPANCY, transform=lambda b: occupancy(visits_of(b, gap)))


def finished_visits(gap: datetime.timedelta = VISIT_GAP, watermark: str = "2 days") -> StreamJob:
    """Each visit once, as soon as no probe can change it any more; for streams that never end.

    A visit is final when the latest event time seen, minus the watermark, passes
    its end by ``gap``.  Its state is dropped then, and so are probes that come
    later than that.
    """
    def build(p: DataFrame) -> DataFrame:
        known = p.where(F.col("ts").isNotNull() & F.col("mac").isNotNull()).withWatermark("ts", watermark)
        network = F.when(F.col("ssid") != WILDCARD, F.col("ssid"))
        return (known.groupBy("mac", F.session_window("ts", f"{gap // datetime.timedelta(microseconds=1)} microseconds"))
                .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("probes"),
                     F.size(F.collect_set(network)).cast("long").alias("networks"))
                .select(*_VISITS.fieldNames()))
    return StreamJob(build, "append", _VISITS)


def passthrough_probes() -> StreamJob:
    """Every parsed record, appended as it arrives."""
    return StreamJob(lambda p: p.select(*PARSED_COLUMNS), "append", _PARSED_SCHEMA)


def start_job(job: StreamJob, parsed_stream: DataFrame, out: str, checkpoint: str,
              url: str | None = None, send: Sender | None = None, console: bool | None = None,
              **trigger) -> StreamingQuery:
    """Start ``job`` over a parsed probe stream; results land under ``out``."""
    actions = []
    if job.payload is not None and (url or send):
        payload = job.payload

        def deliver(rows: DataFrame, epoch: int) -> None:
            post_payloads(payload(rows), url, send)
        actions.append(deliver)
    if job.console if console is None else console:
        def show(rows: DataFrame, epoch: int) -> None:
            print_result(rows, title=f"Batch: {epoch}")
        actions.append(show)
    return start_query(job.build(parsed_stream), out, checkpoint, job.mode, tuple(actions),
                       job.transform, **trigger)
