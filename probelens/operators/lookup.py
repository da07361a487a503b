"""Longest-prefix MAC vendor lookup as equi-joins.

A registry row covers the MACs whose first ``bits / 4`` hex digits equal its
prefix; the longest matching prefix decides.  Rather than a range or theta
join, each prefix length present in the registry becomes one equi-join on
``substring(mac, 1, bits / 4)``, and the vendor is taken from the longest length
that matched.  The registry is small and does not grow with the probes; it is
broadcast only after its size has been checked, otherwise the joins shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.sources.vendors import clean_vendors

# Largest registry (rows per prefix length) that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
UNKNOWN_VENDOR = "None"


def _prefix_lengths(vendors: DataFrame) -> list[tuple[int, int]]:
    """(bits, rows) per prefix length: at most 49 rows, since bits <= 48.

    Counted on the raw registry, so repeats are included: an upper bound of the
    deduplicated size, which is all the broadcast check needs.
    """
    rows = (vendors.where(F.col("prefix").isNotNull() & F.col("bits").isNotNull())
            .groupBy(F.col("bits").cast("int").alias("bits")).count().collect())
    return sorted(((r["bits"], r["count"]) for r in rows), reverse=True)


def with_vendor(df: DataFrame, vendors: DataFrame, mac_col: str = "mac",
                out_col: str = "vendor", unknown: str = UNKNOWN_VENDOR) -> DataFrame:
    """Add ``out_col``: vendor of the longest registry prefix of ``mac_col``.

    Matching ignores case; MACs matching nothing (including text that is not a
    MAC at all) get ``unknown``.  Row count and order of ``df`` are unchanged.
    """
    reg = clean_vendors(vendors)
    lengths = [(bits, rows) for bits, rows in _prefix_lengths(vendors) if bits % 4 == 0]
    # One registry side keyed "bits:prefix" serves every prefix length, so the
    # joins below share a single scan, deduplication and broadcast.
    side = reg.select(F.concat_ws(":", F.col("bits").cast("string"), F.col("prefix")).alias("_vkey"), "vendor")
    if sum(rows for _, rows in lengths) <= BROADCAST_MAX_ROWS:
        side = F.broadcast(side)
    key = F.lower(F.col(mac_col))
    out = df
    picked = []
    for i, (bits, _) in enumerate(lengths):
        v = side.alias(f"_v{i}")
        probe_key = F.concat(F.lit(f"{bits}:"), F.substring(key, 1, bits // 4))
        out = (out.join(v, probe_key == F.col(f"_v{i}._vkey"), "left")
               .withColumn(f"_vv{i}", F.col(f"_v{i}.vendor"))
               .drop(F.col(f"_v{i}._vkey")).drop(F.col(f"_v{i}.vendor")))
        picked.append(f"_vv{i}")
    vendor = F.coalesce(*[F.col(c) for c in picked], F.lit(unknown)) if picked else F.lit(unknown)
    return out.withColumn(out_col, vendor).drop(*picked)
