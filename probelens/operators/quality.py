"""Time series and data-quality views of the probe topic.

* probes per hour of event time, for the dashboard's time series;
* how late records reach the topic after their event time, per topic
  partition, to size watermarks for windowed streaming jobs;
* how many devices use randomized (locally administered) MAC addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.functions.text import utc_hour

# A MAC is locally administered (typically randomized) when bit 0x02 of its
# first octet is set: the second hex digit is one of these.
LOCAL_BIT_DIGITS = "2367abef"
MAC_PATTERN = "^[0-9a-fA-F]{12}\\z"


def probes_per_hour(probes: DataFrame) -> DataFrame:
    """Rows, distinct timestamps, devices and networks per hour of event time."""
    return (probes.where(F.col("ts").isNotNull())
            .groupBy(utc_hour(F.col("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_distinct("ts").cast("long").alias("probes"),
                 F.count_distinct("mac").cast("long").alias("devices"),
                 F.count_distinct("ssid").cast("long").alias("ssids")))


def arrival_delays(parsed_with_append_time: DataFrame, late_after_seconds: float = 3600.0,
                   plausible_days: int = 30) -> DataFrame:
    """How late records reach each topic partition, to size the watermarks of windowed streams.

    Delay is the broker append time minus the event time, in whole seconds.
    Records that are off by more than ``plausible_days`` either way come from a
    wrong clock or a broken time: they are counted as implausible and left out of
    late, the percentiles and the longest delay, which are null without any other.
    """
    limit = F.lit(plausible_days * 86_400)
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("ts")) / F.lit(1_000_000.0))
    timed = parsed_with_append_time.where(F.col("ts").isNotNull()).withColumn("delay", delay)
    known = F.when(F.abs("delay") <= limit, F.col("delay"))
    # Whole seconds: a percentile keeps one number for each different delay.
    return (timed.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.abs("delay") > limit).alias("implausible"),
                 F.count_if(known > F.lit(late_after_seconds)).alias("late"),
                 F.percentile(known, 0.5).alias("median_seconds"), F.percentile(known, 0.99).alias("p99_seconds"),
                 F.max(known).alias("max_seconds")))


def is_randomized(mac) -> F.Column:
    mac = F.col(mac) if isinstance(mac, str) else mac
    return mac.rlike(MAC_PATTERN) & F.lower(F.substring(mac, 2, 1)).isin(list(LOCAL_BIT_DIGITS))


def randomized_devices(probes: DataFrame) -> DataFrame:
    """Per vendor label: distinct devices and those with a locally administered MAC."""
    return (probes.where(F.col("mac").isNotNull())
            .groupBy("vendor")
            .agg(F.count_distinct("mac").cast("long").alias("devices"),
                 F.count_distinct(F.when(is_randomized("mac"), F.col("mac"))).cast("long").alias("randomized")))
