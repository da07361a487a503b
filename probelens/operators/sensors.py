"""The sensors behind the captures: clocks, health, and the access points they hear."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions import frames as fr
from probelens.functions.text import MICROS_PER_DAY, utc_date
from probelens.operators.ingest import WILDCARD
from probelens.sources.captures import split_packets

MAX_OFFSET = datetime.timedelta(seconds=60)
MICROS_PER_MINUTE = 60_000_000
# Signals at least this strong come from inside.
INSIDE_DBM = -65


def clock_offsets(probes: DataFrame, max_offset: datetime.timedelta = MAX_OFFSET) -> DataFrame:
    """How far the clocks of two files are apart, from the probes that both hold.

    ``probes`` have a ``sequence`` number.  Files share a probe if each has
    exactly one of that device, network and number, at most ``max_offset``
    apart.  Returns a row for each pair of files with shared probes: their number,
    the median offset (positive when the clock of file_b is ahead) and the median
    distance from it, in seconds.

    A probe only meets those of the same time slot, so a number that comes round
    again later adds no pairs.
    """
    limit = max_offset // datetime.timedelta(microseconds=1)
    if limit <= 0:
        raise ValueError("the largest offset must be positive")
    key = ["mac", "ssid", "sequence"]
    single = (probes.groupBy("file", *key).agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("ts")).alias("us")).where("n = 1")
              .withColumn("own", F.floor(F.col("us") / limit)))
    near = (single.select(*key, F.explode(F.array("own", F.col("own") + 1)).alias("slot"), F.struct("file", "us", "own").alias("seen"))
            .groupBy(*key, "slot").agg(F.collect_list("seen").alias("seen")).where(F.size("seen") > 1))
    # Both probes of a pair are in the slot of the later one, and maybe in the next: it counts in the first of them.
    pairs = (near.select("slot", "seen", F.explode("seen").alias("a")).select("slot", "a", F.explode("seen").alias("b"))
             .where((F.col("a.file") < F.col("b.file")) & (F.greatest("a.own", "b.own") == F.col("slot")))
             .select(F.col("a.file").alias("file_a"), F.col("b.file").alias("file_b"), (F.col("b.us") - F.col("a.us")).alias("offset"))
             .where(F.abs("offset") <= limit))
    of_pair = Window.partitionBy("file_a", "file_b")
    return (pairs.withColumn("middle", F.median("offset").over(of_pair)).groupBy("file_a", "file_b")
            .agg(F.count(F.lit(1)).alias("shared"), (F.first("middle") / 1_000_000).alias("offset_seconds"),
                 (F.median(F.abs(F.col("offset") - F.col("middle"))) / 1_000_000).alias("spread_seconds")))


def _framed(files: DataFrame) -> tuple[DataFrame, Column]:
    """Packets with the header bytes of the record splitter, and whether one is a management frame with its subtype byte."""
    packets = split_packets(files, header_fields=True)
    long_enough = (F.length("data") >= 4) & (F.length("data") >= F.col("radiotap_len") + 2)
    return packets, long_enough & (fr.frame_type(F.col("fc0")) == fr.FRAME_TYPE_MANAGEMENT)


def _is_probe(management: Column) -> Column:
    return (management & (fr.frame_subtype(F.col("fc0")) == fr.SUBTYPE_PROBE_REQUEST)
            & (F.length("data") >= F.col("radiotap_len") + fr.MGMT_HEADER_LEN))


def _ssid() -> Column:
    return fr.ssid_text(F.col("data"), F.col("radiotap_len"), known=(F.col("ie_id"), F.col("ie_len")))


def _silences(records: DataFrame) -> DataFrame:
    """The longest time without a record in each sensor's day, whose start and end count as records.

    Records are put in order within a minute, and then the minutes of a day, so
    no task orders all records of a day.
    """
    in_minute = Window.partitionBy("sensor", "minute").orderBy("us")
    gaps = records.select("sensor", "minute", "us", (F.col("us") - F.lag("us").over(in_minute)).alias("gap"))
    minutes = (gaps.groupBy("sensor", "minute").agg(F.min("us").alias("first"), F.max("us").alias("last"), F.max("gap").alias("inside"))
               .withColumn("day", F.floor(F.col("first") / MICROS_PER_DAY)))
    in_day = Window.partitionBy("sensor", "day").orderBy("minute")
    start = F.col("day") * MICROS_PER_DAY
    before = F.col("first") - F.coalesce(F.lag("last").over(in_day), start)
    after = F.coalesce(F.lead("first").over(in_day), start + MICROS_PER_DAY) - F.col("last")
    return (minutes.select("sensor", "day", F.greatest("inside", before, after).alias("silence"))
            .groupBy("sensor", "day").agg(F.max("silence").alias("silence")))


def sensor_health(files: DataFrame) -> DataFrame:
    """Daily report on each sensor, that is, on each folder of capture files.

    frames of all kinds, valid probes, rejected probe requests, clock_steps
    (records earlier than the one before them in their file) and the longest
    silence in seconds.  Days without records, between a sensor's first and last,
    have a row too.
    """
    packets, management = _framed(files)
    probe, ssid = _is_probe(management), _ssid()
    in_file = Window.partitionBy("file").orderBy("packet_no")
    records = (packets.select("file", "packet_no", F.unix_micros("ts").alias("us"),
                              F.coalesce(probe & ssid.isNotNull(), F.lit(False)).alias("probe"),
                              F.coalesce(probe & ssid.isNull(), F.lit(False)).alias("rejected"))
               .withColumn("step", F.coalesce(F.col("us") < F.lag("us").over(in_file), F.lit(False)))
               .select(F.regexp_extract("file", "(?s)^(.*)/", 1).alias("sensor"), F.floor(F.col("us") / MICROS_PER_DAY).alias("day"),
                       F.floor(F.col("us") / MICROS_PER_MINUTE).alias("minute"), "us", "probe", "rejected", "step"))
    counts = records.groupBy("sensor", "day").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if("probe").alias("probes"), F.count_if("rejected").alias("rejected"),
        F.count_if("step").alias("clock_steps"))
    days = counts.groupBy("sensor").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    none = F.lit(0).cast("long")
    return (days.join(counts, ["sensor", "day"], "left").join(_silences(records), ["sensor", "day"], "left")
            .select("sensor", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                    *(F.coalesce(name, none).alias(name) for name in ("frames", "probes", "rejected", "clock_steps")),
                    (F.coalesce("silence", F.lit(MICROS_PER_DAY)) / 1_000_000).alias("longest_silence")))


def visitors_and_passers(probes: DataFrame, inside: int = INSIDE_DBM) -> DataFrame:
    """Devices of each UTC day by the strongest signal of their probes: inside, passing outside, or unknown.

    ``probes`` have a ``signal`` in dBm, null where the sensor recorded none.
    """
    strongest = probes.groupBy(utc_date(F.col("ts")).alias("day"), "mac").agg(F.max("signal").alias("signal"))
    counts = strongest.groupBy("day").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.col("signal") >= inside).alias("visitors"),
        F.count_if(F.col("signal") < inside).alias("passers"), F.count_if(F.col("signal").isNull()).alias("unknown"))
    return counts.withColumn("visit_share", F.try_divide("visitors", F.col("visitors") + F.col("passers")))


# Beacons and probe responses: 12 bytes of fixed fields after the header, then elements.
ACCESS_POINT_SUBTYPES = (5, 8)
CAPABILITIES, FIRST_ELEMENT, PRIVACY_BIT = 35, 37, 16


def access_points(files: DataFrame) -> DataFrame:
    """Access points by address and network name, with how many devices ask for that network.

    A point is open if at least one of its frames announces no encryption.
    Devices are those with a probe for exactly this name.
    """
    packets, management = _framed(files)
    data, start = F.col("data"), F.col("radiotap_len") + FIRST_ELEMENT
    size = fr.byte_at(data, start + 1)
    name = F.try_validate_utf8(F.substring(data, start + 2, size).cast("string"))
    beacon = management & fr.frame_subtype(F.col("fc0")).isin(*ACCESS_POINT_SUBTYPES)
    named = beacon & (fr.byte_at(data, start) == fr.ELEMENT_SSID) & (F.length(data) >= start + 1 + size)
    bssid = F.lower(F.hex(F.substring(data, F.col("radiotap_len") + 17, F.lit(6))))
    is_open = fr.byte_at(data, F.col("radiotap_len") + CAPABILITIES).bitwiseAND(PRIVACY_BIT) == 0
    probe = _is_probe(management)
    # One pass for both kinds of frame; a row has either a bssid or a mac.
    heard = (packets.where(named | probe)
             .select("ts", F.when(named, name).otherwise(_ssid()).alias("ssid"), F.when(named, bssid).alias("bssid"),
                     F.when(named, is_open).alias("open"), F.when(~F.coalesce(named, F.lit(False)), fr.source_mac(data, F.col("radiotap_len"))).alias("mac"))
             .where("ssid is not null and (bssid is not null or ssid not in ('', '%s'))" % WILDCARD)
             .groupBy("ssid", "bssid", "mac")
             .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("frames"), F.bool_or("open").alias("open")))
    heard = heard.checkpoint()
    asked = heard.where("mac is not null").groupBy("ssid").agg(F.count(F.lit(1)).alias("devices"))
    return (heard.where("bssid is not null").join(asked, "ssid", "left")
            .select("bssid", "ssid", "first_seen", "last_seen", "frames", "open", F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))
