"""Time order of probes: replay sequence, first probe per timestamp, gaps.

None of these sorts all rows in one task.  Numbering goes through
:func:`probelens.operators.ordering.number_rows`; gaps use a window per time
bucket whose width is derived from the data, plus a small per-bucket table
that carries the first timestamp of the next non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelens.operators.messages import to_messages
from probelens.operators.ordering import number_rows

ARRIVAL = ["file", "packet_no"]
PROBE_COLUMNS = ["file", "packet_no", "ts", "ssid", "vendor", "mac"]


def first_per_timestamp(probes: DataFrame) -> DataFrame:
    """The first probe to arrive at each distinct ts, with all its columns.

    ``min_by`` aggregates partially on the map side, so a burst of probes that
    share one timestamp is reduced before the shuffle.
    """
    rest = [c for c in PROBE_COLUMNS if c != "ts"]
    first = F.min_by(F.struct(*rest), F.struct(*ARRIVAL))
    return (probes.where(F.col("ts").isNotNull()).groupBy("ts").agg(first.alias("_p"))
            .select("ts", *[F.col(f"_p.{c}").alias(c) for c in rest]))


def chronological(probes: DataFrame) -> DataFrame:
    """Every probe with ``seq``: its position by ts, then file, then packet_no."""
    ordered = number_rows(probes, [F.col("ts"), F.col("file"), F.col("packet_no")], "seq")
    return ordered.select("seq", "ts", "file", "packet_no", "ssid", "vendor", "mac")


def replay_messages(probes: DataFrame) -> DataFrame:
    """Unquoted messages of all probes, numbered in replay order."""
    return to_messages(chronological(probes), keep=("seq",))


def replay_first_messages(probes: DataFrame) -> DataFrame:
    """Messages of the first probe per timestamp, numbered by ascending ts."""
    firsts = number_rows(first_per_timestamp(probes), [F.col("ts")], "seq")
    return to_messages(firsts, keep=("seq",))


def interarrival_gaps(probes: DataFrame, speed: float = 1.0) -> DataFrame:
    """Seconds from each distinct ts to the next larger one, divided by ``speed``.

    The last ts has 0.  ``lead`` runs within each second, which has at most a
    million distinct timestamps whatever the clocks did.  The last one of a
    second takes the first of the next second seen that day, and the last one
    of a day the first of the next day.
    """
    if speed <= 0:
        raise ValueError("speed must be positive")
    us = F.unix_micros("ts")
    stamps = (probes.where(F.col("ts").isNotNull()).select(us.alias("us")).distinct()
              .withColumn("second", F.floor(F.col("us") / 1_000_000)))
    seconds = stamps.groupBy("second").agg(F.min("us").alias("first")).withColumn("day", F.floor(F.col("second") / 86_400))
    days = seconds.groupBy("day").agg(F.min("first").alias("first"))
    next_day = days.select("day", F.lead("first").over(Window.orderBy("day")).alias("next_day"))
    later = (seconds.join(next_day, "day")
             .select("second", F.coalesce(F.lead("first").over(Window.partitionBy("day").orderBy("second")),
                                          "next_day").alias("later")))
    following = F.coalesce(F.lead("us").over(Window.partitionBy("second").orderBy("us")), "later")
    gap = F.coalesce((following - F.col("us")) / F.lit(1_000_000.0) / F.lit(float(speed)), F.lit(0.0))
    return stamps.join(later, "second").select(F.timestamp_micros("us").alias("ts"), gap.alias("gap_seconds"))
