"""Device pairs whose directed network sets overlap by at least ``t`` networks.

Joining every device with every other device that asked for the same network
emits all pairs of a popular network, which grows with the square of its
audience.  This uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006;
Vernica, Carey and Li, SIGMOD 2010), which is exact: order every device's set
by global network frequency, rarest first; two sets sharing at least ``t``
networks must share one of the first ``|S| - t + 1`` networks of each set.
Candidate pairs therefore come only from those rare prefix networks.  Devices
with fewer than ``t`` networks never pair.

The pairs themselves may be thousands of times as many as the devices, so they
are never shuffled: each device takes its set along to the join, which verifies
a pair where it is made and keeps it at the rarest common network only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.operators.metrics import by_kind
from probelens.operators.ordering import number_rows

# Devices of one network that are compared with each other or with as many others at once.
BLOCK_DEVICES = 1024
# Largest set taken along, once for each of its networks.
CARRIED_NETWORKS = 200


def device_network_sets(probes: DataFrame) -> DataFrame:
    """(mac, ssid): distinct directed networks of each non-null device."""
    return (by_kind(probes, "directed").where(F.col("mac").isNotNull())
            .select("mac", "ssid").distinct())


def _in_order(mac: str, other: str, shared: Column) -> list[Column]:
    return [F.least(mac, other).alias("mac_a"), F.greatest(mac, other).alias("mac_b"), shared.cast("long").alias("shared")]


def _bits(networks: str) -> Column:
    """One of 64 bits for each network; the most popular ones have different bits."""
    return F.expr(f"aggregate({networks}, 0L, (bits, n) -> bits | shiftleft(1L, cast(n % 64 as int)))")


def _pairs_of_carried(sets: DataFrame, min_shared: int) -> DataFrame:
    """Pairs within ``sets``, each found at the first network that both have."""
    prefix = (sets.select("mac", "networks", F.posexplode(F.slice("networks", 1, F.size("networks") - min_shared + 1)).alias("at", "network"))
              .select("mac", "network", F.slice("networks", F.lit(1), F.col("at")).alias("rarer"),
                      F.slice("networks", F.col("at") + 2, F.size("networks")).alias("later")))
    # Few rows: each stands for more than BLOCK_DEVICES others.
    crowded = (prefix.groupBy("network").count().where(F.col("count") > BLOCK_DEVICES)
               .select("network", F.ceil(F.col("count") / BLOCK_DEVICES).cast("int").alias("blocks")))
    placed = (prefix.withColumns({"rarer_bits": _bits("rarer"), "later_bits": _bits("later")})
              .withColumn("doubled", F.size("later") - F.bit_count("later_bits"))
              .join(F.broadcast(crowded), "network", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("mac"), "blocks").cast("int")))
    device = F.struct("mac", "rarer", "later", "rarer_bits", "later_bits", "doubled")
    # The join takes far longer than its input's size suggests, so its partitions are not to be merged.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a = (placed.select("network", F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"),
                       device.alias("a")).repartition(tasks, "network", "low", "high"))
    b = (placed.select("network", F.explode(F.sequence(F.lit(0), "block")).alias("low"), F.col("block").alias("high"),
                       device.alias("b")).repartition(tasks, "network", "low", "high"))
    once = (F.col("low") < F.col("high")) | (F.col("a.mac") < F.col("b.mac"))
    # Common bits, and networks that share a bit, are at least as many as common networks.
    enough = F.bit_count(F.col("a.later_bits").bitwiseAND(F.col("b.later_bits"))) + F.least("a.doubled", "b.doubled") >= min_shared - 1
    first = (F.col("a.rarer_bits").bitwiseAND(F.col("b.rarer_bits")) == 0) | ~F.arrays_overlap("a.rarer", "b.rarer")
    shared = F.size(F.array_intersect("a.later", "b.later")) + 1
    return (a.join(b, ["network", "low", "high"]).where(once & enough & first & (shared >= min_shared))
            .select(*_in_order("a.mac", "b.mac", shared)))


def _pairs_of_wide(sets: DataFrame, min_shared: int) -> DataFrame:
    """Pairs with a device of more than CARRIED_NETWORKS networks: few devices, so their pairs can be counted."""
    rows = sets.select("mac", F.size("networks").alias("size"), F.explode("networks").alias("network"))
    wide = rows.where(F.col("size") > CARRIED_NETWORKS).select("network", F.col("mac").alias("wide"))
    return (rows.join(wide, "network")
            .where((F.col("size") <= CARRIED_NETWORKS) | (F.col("mac") < F.col("wide")))
            .groupBy("mac", "wide").count().where(F.col("count") >= min_shared)
            .select(*_in_order("mac", "wide", F.col("count"))))


def shared_network_pairs(probes: DataFrame, min_shared: int = 3) -> DataFrame:
    """``mac_a < mac_b`` with ``shared`` >= ``min_shared`` common directed networks."""
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    pairs = device_network_sets(probes)
    rarest_first = number_rows(pairs.groupBy("ssid").agg(F.count(F.lit(1)).alias("_df")), ["_df", "ssid"], "network")
    sets = (pairs.join(rarest_first, "ssid").groupBy("mac").agg(F.sort_array(F.collect_list("network")).alias("networks"))
            .where(F.size("networks") >= min_shared).checkpoint())
    return _pairs_of_carried(sets.where(F.size("networks") <= CARRIED_NETWORKS), min_shared).union(
        _pairs_of_wide(sets, min_shared))
