"""Dashboard counts, per-vendor tables and rankings over parsed probes.

Inputs are probe frames with ``ts, ssid, vendor, mac`` (parsed messages or
ingested captures).  All functions are declarative aggregates: Spark combines
map-side (partial aggregation) before it shuffles, and distinct counts shuffle
on the (group, value) pair, so a hot value such as ``BROADCAST`` or one loud
device never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.operators.ordering import number_rows, take_ranked

WILDCARD = "BROADCAST"
DEFAULT_RSD = 0.05
# Vendors named by the offline vendor report; every other vendor is "Others".
NAMED_VENDORS = ("Apple", "SamsungE", "Nokia", "HTC", "Sony", "Rim")
OTHERS = "Others"


def is_directed(ssid: Column | None = None) -> Column:
    """A directed probe names a network: ssid non-null and not exactly BROADCAST."""
    s = F.col("ssid") if ssid is None else ssid
    return s.isNotNull() & (s != F.lit(WILDCARD))


def is_wildcard(ssid: Column | None = None) -> Column:
    s = F.col("ssid") if ssid is None else ssid
    return s == F.lit(WILDCARD)


def by_kind(probes: DataFrame, kind: str) -> DataFrame:
    """Keep ``directed`` or ``wildcard`` probes (case-sensitive; NULL is neither)."""
    if kind == "directed":
        return probes.where(is_directed())
    if kind == "wildcard":
        return probes.where(is_wildcard())
    raise ValueError(f"kind must be 'directed' or 'wildcard', not {kind!r}")


def by_key(probes: DataFrame, ssid: str | None = None, mac: str | None = None) -> DataFrame:
    """Keep the probes of one network and/or one device (exact match)."""
    out = probes
    if ssid is not None:
        out = out.where(F.col("ssid") == F.lit(ssid))
    if mac is not None:
        out = out.where(F.col("mac") == F.lit(mac))
    return out


def _distinct(col: Column, exact: bool, rsd: float) -> Column:
    return F.count_distinct(col) if exact else F.approx_count_distinct(col, rsd)


def _single_count(probes: DataFrame, col: str, name: str, exact: bool, rsd: float,
                  where: Column | None = None) -> DataFrame:
    c = F.col(col) if where is None else F.when(where, F.col(col))
    return probes.agg(_distinct(c, exact, rsd).cast("long").alias(name))


def _probe_count(probes: DataFrame, where: Column | None, exact: bool, rsd: float, by: str) -> DataFrame:
    if by == "row":
        counted = F.count(F.lit(1)) if where is None else F.count_if(where)
        return probes.agg(counted.cast("long").alias("probes"))
    if by != "ts":
        raise ValueError("by must be 'ts' or 'row'")
    return _single_count(probes, "ts", "probes", exact, rsd, where)


def total_probes(probes: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD, by: str = "ts") -> DataFrame:
    """Probes as the dashboard counts them: distinct non-null timestamps.

    Probes sharing a timestamp count once; ``by="row"`` counts every row instead.
    """
    return _probe_count(probes, None, exact, rsd, by)


def directed_probes(probes: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD,
                    by: str = "ts") -> DataFrame:
    """Distinct timestamps of directed probes (rows with ``by="row"``)."""
    return _probe_count(probes, is_directed(), exact, rsd, by)


def wildcard_probes(probes: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD,
                    by: str = "ts") -> DataFrame:
    """Distinct timestamps of wildcard probes (rows with ``by="row"``)."""
    return _probe_count(probes, is_wildcard(), exact, rsd, by)


def distinct_devices(probes: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD) -> DataFrame:
    return _single_count(probes, "mac", "devices", exact, rsd)


def distinct_ssids(probes: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD) -> DataFrame:
    return _single_count(probes, "ssid", "ssids", exact, rsd)


def distinct_vendors(probes: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD) -> DataFrame:
    return _single_count(probes, "vendor", "vendors", exact, rsd)


def dashboard_metrics(probes: DataFrame, exact: bool = True, rsd: float = DEFAULT_RSD) -> DataFrame:
    """All six dashboard counts in one scan.

    Exact counts take one row for each column's value, not one for each count:
    a timestamp keeps whether it has directed and wildcard probes.
    """
    if exact:
        named = ("mac", "ssid", "vendor")
        no_time, no_text = F.lit(None).cast("timestamp"), F.lit(None).cast("string")
        values = [F.struct(F.lit("ts").alias("kind"), F.col("ts").alias("ts"), no_text.alias("text")),
                  *(F.struct(F.lit(c).alias("kind"), no_time.alias("ts"), F.col(c).alias("text")) for c in named)]
        distinct = (probes.select(is_directed().alias("directed"), is_wildcard().alias("wildcard"), F.explode(F.array(*values)).alias("v"))
                    .groupBy("v.kind", "v.ts", "v.text")
                    .agg(F.bool_or("directed").alias("directed"), F.bool_or("wildcard").alias("wildcard")))
        timed = F.col("ts").isNotNull()
        return distinct.agg(
            F.count("ts").alias("probes"), F.count_if(timed & F.col("directed")).alias("directed"),
            F.count_if(timed & F.col("wildcard")).alias("wildcard"),
            *(F.count(F.when(F.col("kind") == c, F.col("text"))).alias(name) for c, name in zip(named, ("devices", "ssids", "vendors"))))
    return probes.agg(
        _distinct(F.col("ts"), exact, rsd).cast("long").alias("probes"),
        _distinct(F.when(is_directed(), F.col("ts")), exact, rsd).cast("long").alias("directed"),
        _distinct(F.when(is_wildcard(), F.col("ts")), exact, rsd).cast("long").alias("wildcard"),
        _distinct(F.col("mac"), exact, rsd).cast("long").alias("devices"),
        _distinct(F.col("ssid"), exact, rsd).cast("long").alias("ssids"),
        _distinct(F.col("vendor"), exact, rsd).cast("long").alias("vendors"),
    )


def total_probe_rows(parsed: DataFrame, value_col: str = "value") -> DataFrame:
    """Row counts with no deduplication: readable records, directed, wildcard."""
    return parsed.agg(
        F.count(F.col(value_col)).cast("long").alias("rows"),
        F.count_if(is_directed()).cast("long").alias("directed_rows"),
        F.count_if(is_wildcard()).cast("long").alias("wildcard_rows"),
    )


def devices_per_vendor(probes: DataFrame) -> DataFrame:
    """Distinct devices per vendor label; NULL vendor and NULL mac each count as values."""
    return (probes.select("vendor", "mac").dropDuplicates(["vendor", "mac"])
            .groupBy("vendor").agg(F.count(F.lit(1)).cast("long").alias("devices")))


def directed_per_vendor(probes: DataFrame) -> DataFrame:
    """Directed probe rows per vendor, every repeat counted."""
    return (by_kind(probes, "directed").groupBy("vendor")
            .agg(F.count(F.lit(1)).cast("long").alias("probes")))


def ssid_popularity(probes: DataFrame) -> DataFrame:
    """Probe rows per network, BROADCAST as one group, repeats counted."""
    return (probes.where(F.col("ssid").isNotNull()).groupBy("ssid")
            .agg(F.count(F.lit(1)).cast("long").alias("probes")))


def devices_per_ssid(probes: DataFrame) -> DataFrame:
    """Distinct non-null devices per network."""
    return (probes.where(F.col("ssid").isNotNull()).groupBy("ssid")
            .agg(F.count_distinct("mac").cast("long").alias("devices")))


def vendor_order(desc_col: str = "devices") -> list[Column]:
    """Largest first, then vendor ascending with the NULL vendor last among equals."""
    return [F.col(desc_col).desc(), F.col("vendor").asc_nulls_last()]


def rank_vendors(per_vendor: DataFrame) -> DataFrame:
    """Rank rows of :func:`devices_per_vendor` (1-based, unique, consecutive)."""
    ranked = number_rows(per_vendor, vendor_order(), name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "vendor", "devices")


def vendor_ranking(probes: DataFrame) -> DataFrame:
    """Vendors by distinct devices, largest first."""
    return rank_vendors(devices_per_vendor(probes))


def top_ssids(probes: DataFrame, k: int = 4, skip: int = 1) -> DataFrame:
    """Networks at positions ``skip+1 .. skip+k`` by probe rows, ties by ssid descending."""
    order = [F.col("probes").desc(), F.col("ssid").desc()]
    return take_ranked(ssid_popularity(probes), order, k, skip).select("rank", "ssid", "probes")


def top_directed_ssids(probes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested real networks (directed probes only)."""
    return top_ssids(by_kind(probes, "directed"), k=k, skip=0)


def _device_vendors(probes: DataFrame) -> DataFrame:
    return devices_per_vendor(probes.where(F.col("mac").isNotNull()))


def vendor_buckets(probes: DataFrame, named: Sequence[str] = NAMED_VENDORS) -> DataFrame:
    """Devices per named vendor, and every other vendor (``None`` too) as Others."""
    bucket = F.when(F.col("vendor").isin(list(named)), F.col("vendor")).otherwise(F.lit(OTHERS))
    return (_device_vendors(probes).groupBy(bucket.alias("vendor"))
            .agg(F.sum("devices").cast("long").alias("devices"))
            .where(F.col("devices") > 0))


def others_running_total(probes: DataFrame, named: Sequence[str] = NAMED_VENDORS) -> DataFrame:
    """Cumulative devices over the vendors outside ``named``, in vendor order.

    The window runs over one row per vendor label, which the registry bounds.
    """
    others = _device_vendors(probes).where(
        ~F.coalesce(F.col("vendor").isin(list(named)), F.lit(False)))
    upto = Window.orderBy(F.col("vendor").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return others.select("vendor", F.sum("devices").over(upto).cast("long").alias("running_devices"))
