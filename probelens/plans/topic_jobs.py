"""Batch jobs over the probe topic (``probe_messages``), plus the vendor registry.

Parameters default to the busiest network and the two loudest devices of the
sensor data, which always have rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.operators import metrics as m
from probelens.operators import networks as n
from probelens.operators import periods as p
from probelens.operators import quality as q
from probelens.operators import visits as v
from probelens.operators.cleaning import anonymous_probes as _anonymous
from probelens.operators.cleaning import clean_probes
from probelens.operators.lookup import with_vendor
from probelens.operators.messages import PARSED_COLUMNS, parse_messages
from probelens.operators.pairs import shared_network_pairs as _pairs
from probelens.plans import tables as t
from probelens.session import scratch_path
from probelens.sinks import metric_payloads as _metric_payloads
from probelens.sinks import vendor_payloads as _vendor_payloads
from probelens.sources.probes_table import read_topic_probes, write_topic_probes

DEFAULT_SSID = "Praca-Livre-WiFi"
DEFAULT_MAC = "f0c1d24e21c9"
DEFAULT_MAC_B = "6e44107a0b35"


def read_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with position, append time and value as UTF-8 text."""
    return t.messages(spark, tables_dir).select("topic", "partition", "offset", "timestamp", "value")


def parse_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record parsed positionally into ts, ssid, vendor, mac."""
    return t.parsed(spark, tables_dir).select(*PARSED_COLUMNS)


def parse_quoted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record parsed as one quoted CSV line."""
    return t.parsed(spark, tables_dir, quoted=True).select(*PARSED_COLUMNS)


def load_topic_probes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the topic into the clean probes table under ``root`` and return its probes, each once.

    Records that can't be read go to a table of their own.  By default, root is
    a new folder in the shared scratch space.
    """
    root = root or scratch_path(spark, "topic")
    write_topic_probes(t.topic_records(spark, tables_dir), root)
    return read_topic_probes(spark, root)


def device_visits(spark: SparkSession, tables_dir: str, gap: datetime.timedelta = v.VISIT_GAP) -> DataFrame:
    """Each device's visits: its probes with pauses shorter than ``gap``."""
    return v.device_visits(t.parsed(spark, tables_dir), gap)


def daily_footfall(spark: SparkSession, tables_dir: str, gap: datetime.timedelta = v.VISIT_GAP) -> DataFrame:
    """Devices, visits, length of stay and peak occupancy of each day."""
    return v.daily_footfall(clean_probes(t.messages(spark, tables_dir)), gap)


def period_visitors(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Devices of every period of days, and those that came back, from daily summaries without addresses.

    The topic's days are added to the summaries under ``root``, by default a new
    folder in the shared scratch space.
    """
    root = root or scratch_path(spark, "days")
    p.write_day_summaries(clean_probes(t.messages(spark, tables_dir)), root)
    return p.period_visitors(p.read_day_summaries(spark, root))


def unusual_hours(spark: SparkSession, tables_dir: str, limit: float = 3.0) -> DataFrame:
    """Hours with far more or fewer devices than the same hour on other days."""
    return p.unusual_hours(clean_probes(t.messages(spark, tables_dir)), limit)


def anonymous_probes(spark: SparkSession, tables_dir: str, secret: str, k: int = 5) -> DataFrame:
    """The topic's probes for sharing: daily device tokens, hourly times and no rare names."""
    return _anonymous(clean_probes(t.messages(spark, tables_dir)), secret, k)


def probes_of_device(spark: SparkSession, tables_dir: str, mac: str = DEFAULT_MAC) -> DataFrame:
    """Every parsed record of one device."""
    return m.by_key(t.parsed(spark, tables_dir), mac=mac).select(*PARSED_COLUMNS)


def vendor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry vendor of every distinct device MAC on the topic."""
    macs = t.parsed(spark, tables_dir).where(F.col("mac").isNotNull()).select("mac").distinct()
    return with_vendor(macs, t.vendors(spark, tables_dir)).select("mac", "vendor")


def total_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null probe timestamps: the dashboard's probe total."""
    return m.total_probes(t.parsed(spark, tables_dir))


def total_probe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable records, directed rows and wildcard rows, every repeat counted."""
    return m.total_probe_rows(parse_messages(t.messages(spark, tables_dir), keep=("value",)))


def directed_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct timestamps of directed probes (ssid set and not exactly BROADCAST)."""
    return m.directed_probes(t.parsed(spark, tables_dir))


def wildcard_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct timestamps of wildcard probes (ssid exactly BROADCAST)."""
    return m.wildcard_probes(t.parsed(spark, tables_dir))


def distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null MACs on the topic."""
    return m.distinct_devices(t.parsed(spark, tables_dir))


def distinct_ssids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null network names, BROADCAST counting as one."""
    return m.distinct_ssids(t.parsed(spark, tables_dir))


def distinct_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null vendor labels, None counting as one."""
    return m.distinct_vendors(t.parsed(spark, tables_dir))


def approx_total_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (rsd 0.05) of distinct probe timestamps."""
    return m.total_probes(t.parsed(spark, tables_dir), exact=False)


def approx_distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (rsd 0.05) of distinct MACs."""
    return m.distinct_devices(t.parsed(spark, tables_dir), exact=False)


def approx_distinct_ssids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (rsd 0.05) of distinct network names."""
    return m.distinct_ssids(t.parsed(spark, tables_dir), exact=False)


def approx_distinct_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (rsd 0.05) of distinct vendor labels."""
    return m.distinct_vendors(t.parsed(spark, tables_dir), exact=False)


def dashboard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six exact dashboard counts from one aggregation over one scan."""
    return m.dashboard_metrics(t.parsed(spark, tables_dir))


def metric_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four fixed dashboard metrics with their single-key JSON payloads."""
    return _metric_payloads(m.dashboard_metrics(t.parsed(spark, tables_dir)))


def devices_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per vendor label (NULL vendor and NULL mac each count)."""
    return m.devices_per_vendor(t.parsed(spark, tables_dir))


def vendor_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per vendor with a {vendor: devices} JSON payload per row."""
    return _vendor_payloads(m.devices_per_vendor(t.parsed(spark, tables_dir)))


def directed_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed probe rows per vendor label, repeats counted."""
    return m.directed_per_vendor(t.parsed(spark, tables_dir))


def vendor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors by distinct devices, largest first, with a unique 1-based rank."""
    return m.vendor_ranking(t.parsed(spark, tables_dir))


def devices_for_ssid(spark: SparkSession, tables_dir: str, ssid: str = DEFAULT_SSID) -> DataFrame:
    """Distinct devices that asked for one network."""
    return n.devices_for_ssid(t.parsed(spark, tables_dir), ssid)


def ssids_for_device(spark: SparkSession, tables_dir: str, mac: str = DEFAULT_MAC) -> DataFrame:
    """Distinct networks one device asked for, BROADCAST included."""
    return n.ssids_for_device(t.parsed(spark, tables_dir), mac)


def common_ssids(spark: SparkSession, tables_dir: str, mac_a: str = DEFAULT_MAC,
                 mac_b: str = DEFAULT_MAC_B) -> DataFrame:
    """Networks both devices asked for, ascending."""
    return n.common_ssids(t.parsed(spark, tables_dir), mac_a, mac_b)


def common_ssid_count(spark: SparkSession, tables_dir: str, mac_a: str = DEFAULT_MAC,
                      mac_b: str = DEFAULT_MAC_B) -> DataFrame:
    """How many networks both devices asked for."""
    return n.common_ssid_count(t.parsed(spark, tables_dir), mac_a, mac_b)


def top_ssids(spark: SparkSession, tables_dir: str, k: int = 4, skip: int = 1) -> DataFrame:
    """Networks at ranks skip+1..skip+k by probe rows (the offline ranking skips rank 1)."""
    return m.top_ssids(t.parsed(spark, tables_dir), k, skip)


def top_directed_ssids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most requested real networks, directed probes only."""
    return m.top_directed_ssids(t.parsed(spark, tables_dir), k)


def devices_per_ssid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per network."""
    return m.devices_per_ssid(t.parsed(spark, tables_dir))


def shared_network_pairs(spark: SparkSession, tables_dir: str, min_shared: int = 3) -> DataFrame:
    """Device pairs sharing at least min_shared directed networks."""
    return _pairs(t.parsed(spark, tables_dir), min_shared)


def probes_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows, probes, devices and networks of the topic, by event time."""
    return q.probes_per_hour(t.parsed(spark, tables_dir))


def arrival_delays(spark: SparkSession, tables_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per topic partition: how many timed records arrived late and the worst delay."""
    msgs = t.messages(spark, tables_dir)
    return q.arrival_delays(parse_messages(msgs, keep=("timestamp",)), late_after_seconds)


def randomized_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor label: devices, and devices with a randomized MAC."""
    return q.randomized_devices(t.parsed(spark, tables_dir))


def telemetry_delivery(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Deliver every dashboard payload (fixed metrics and per-vendor devices).

    The payloads are stored in the shared scratch folder first, and with
    ``url`` those same rows are POSTed, one HTTP session per partition.
    Returns the stored rows.
    """
    from probelens.session import scratch_path
    from probelens.sinks import post_payloads
    probes = t.parsed(spark, tables_dir)
    payloads = (_metric_payloads(m.dashboard_metrics(probes)).select("payload")
                .unionByName(_vendor_payloads(m.devices_per_vendor(probes)).select("payload")))
    outbox = scratch_path(spark, "outbox")
    payloads.write.parquet(outbox)
    payloads = spark.read.schema(payloads.schema).parquet(outbox)
    if url:
        post_payloads(payloads, url=url)
    return payloads


# Expected-result SQL (DuckDB) over the raw tables, stating what the jobs above
# return.  Tests run it against views named probe_messages and mac_vendors.

# The positional parse as a WITH clause: strict UTF-8, split at every comma,
# plain-decimal epoch seconds with up to six fraction digits.
PARSED_PROBES_SQL = r"""
WITH texts AS (
  SELECT topic, "partition", "offset", try(decode(value)) AS value FROM probe_messages
), fields AS (
  SELECT *, string_split(value, ',') AS f FROM texts
), parsed AS (
  SELECT topic, "partition", "offset",
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]{0,6})?')
              THEN make_timestamp(CAST(CAST(f[1] AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END AS ts,
         f[2] AS ssid, f[3] AS vendor, f[4] AS mac, value
  FROM fields
)
"""

PARSED_MESSAGES_SQL = PARSED_PROBES_SQL + """
SELECT topic, "partition", "offset", ts, ssid, vendor, mac FROM parsed
"""

TOPIC_TEXT_SQL = """
SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS value FROM probe_messages
"""

PROBES_OF_DEVICE_SQL = PARSED_PROBES_SQL + f"""
SELECT topic, "partition", "offset", ts, ssid, vendor, mac FROM parsed WHERE mac = '{DEFAULT_MAC}'
"""

TOTAL_PROBES_SQL = PARSED_PROBES_SQL + "SELECT count(DISTINCT ts) AS probes FROM parsed"

DIRECTED_PROBES_SQL = PARSED_PROBES_SQL + """
SELECT count(DISTINCT ts) AS probes FROM parsed WHERE ssid IS NOT NULL AND ssid <> 'BROADCAST'
"""

WILDCARD_PROBES_SQL = PARSED_PROBES_SQL + """
SELECT count(DISTINCT ts) AS probes FROM parsed WHERE ssid = 'BROADCAST'
"""

TOTAL_PROBE_ROWS_SQL = PARSED_PROBES_SQL + """
SELECT count(value) AS "rows",
       count(*) FILTER (WHERE ssid IS NOT NULL AND ssid <> 'BROADCAST') AS directed_rows,
       count(*) FILTER (WHERE ssid = 'BROADCAST') AS wildcard_rows
FROM parsed
"""

DISTINCT_DEVICES_SQL = PARSED_PROBES_SQL + "SELECT count(DISTINCT mac) AS devices FROM parsed"
DISTINCT_SSIDS_SQL = PARSED_PROBES_SQL + "SELECT count(DISTINCT ssid) AS ssids FROM parsed"
DISTINCT_VENDORS_SQL = PARSED_PROBES_SQL + "SELECT count(DISTINCT vendor) AS vendors FROM parsed"

DASHBOARD_METRICS_SQL = PARSED_PROBES_SQL + """
SELECT count(DISTINCT ts) AS probes,
       count(DISTINCT ts) FILTER (WHERE ssid IS NOT NULL AND ssid <> 'BROADCAST') AS directed,
       count(DISTINCT ts) FILTER (WHERE ssid = 'BROADCAST') AS wildcard,
       count(DISTINCT mac) AS devices, count(DISTINCT ssid) AS ssids,
       count(DISTINCT vendor) AS vendors
FROM parsed
"""

METRIC_PAYLOADS_SQL = PARSED_PROBES_SQL + """
, m AS (
  SELECT count(DISTINCT ts) AS p, count(DISTINCT ts) FILTER (WHERE ssid = 'BROADCAST') AS w,
         count(DISTINCT mac) AS d, count(DISTINCT ssid) AS s FROM parsed
), rows AS (
  SELECT 'TotalProbes' AS metric, p AS value FROM m UNION ALL
  SELECT 'count', w FROM m UNION ALL
  SELECT 'TotalDeMacs', d FROM m UNION ALL
  SELECT 'TotalDeSsid', s FROM m
)
SELECT metric, value, CAST(json_object(metric, value) AS VARCHAR) AS payload FROM rows
"""

DEVICES_PER_VENDOR_SQL = PARSED_PROBES_SQL + """
SELECT vendor, count(*) AS devices FROM (SELECT DISTINCT vendor, mac FROM parsed) GROUP BY vendor
"""

VENDOR_PAYLOADS_SQL = PARSED_PROBES_SQL + """
SELECT vendor, devices, CAST(json_object(coalesce(vendor, 'null'), devices) AS VARCHAR) AS payload
FROM (SELECT vendor, count(*) AS devices FROM (SELECT DISTINCT vendor, mac FROM parsed) GROUP BY vendor)
"""

DIRECTED_PER_VENDOR_SQL = PARSED_PROBES_SQL + """
SELECT vendor, count(*) AS probes FROM parsed
WHERE ssid IS NOT NULL AND ssid <> 'BROADCAST' GROUP BY vendor
"""

VENDOR_RANKING_SQL = PARSED_PROBES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY devices DESC, vendor ASC NULLS LAST) AS INTEGER) AS "rank",
       vendor, devices
FROM (SELECT vendor, count(*) AS devices FROM (SELECT DISTINCT vendor, mac FROM parsed) GROUP BY vendor)
"""

DEVICES_FOR_SSID_SQL = PARSED_PROBES_SQL + f"""
SELECT DISTINCT mac FROM parsed WHERE ssid = '{DEFAULT_SSID}'
"""

SSIDS_FOR_DEVICE_SQL = PARSED_PROBES_SQL + f"""
SELECT DISTINCT ssid FROM parsed WHERE mac = '{DEFAULT_MAC}' AND ssid IS NOT NULL
"""

COMMON_SSIDS_SQL = PARSED_PROBES_SQL + f"""
SELECT ssid FROM (
  SELECT ssid FROM parsed WHERE mac = '{DEFAULT_MAC}' AND ssid IS NOT NULL
  INTERSECT
  SELECT ssid FROM parsed WHERE mac = '{DEFAULT_MAC_B}' AND ssid IS NOT NULL
) ORDER BY ssid
"""

COMMON_SSID_COUNT_SQL = PARSED_PROBES_SQL + f"""
SELECT count(*) AS shared FROM (
  SELECT ssid FROM parsed WHERE mac = '{DEFAULT_MAC}' AND ssid IS NOT NULL
  INTERSECT
  SELECT ssid FROM parsed WHERE mac = '{DEFAULT_MAC_B}' AND ssid IS NOT NULL
)
"""

TOP_SSIDS_SQL = PARSED_PROBES_SQL + """
SELECT "rank", ssid, probes FROM (
  SELECT ssid, count(*) AS probes,
         CAST(row_number() OVER (ORDER BY count(*) DESC, ssid DESC) AS INTEGER) AS "rank"
  FROM parsed WHERE ssid IS NOT NULL GROUP BY ssid
) WHERE "rank" BETWEEN 2 AND 5
"""

TOP_DIRECTED_SSIDS_SQL = PARSED_PROBES_SQL + """
SELECT "rank", ssid, probes FROM (
  SELECT ssid, count(*) AS probes,
         CAST(row_number() OVER (ORDER BY count(*) DESC, ssid DESC) AS INTEGER) AS "rank"
  FROM parsed WHERE ssid IS NOT NULL AND ssid <> 'BROADCAST' GROUP BY ssid
) WHERE "rank" <= 10
"""

DEVICES_PER_SSID_SQL = PARSED_PROBES_SQL + """
SELECT ssid, count(DISTINCT mac) AS devices FROM parsed WHERE ssid IS NOT NULL GROUP BY ssid
"""

# Brute force on purpose: every pair of devices sharing a network is counted.
SHARED_NETWORK_PAIRS_SQL = PARSED_PROBES_SQL + """
, s AS (
  SELECT DISTINCT mac, ssid FROM parsed
  WHERE mac IS NOT NULL AND ssid IS NOT NULL AND ssid <> 'BROADCAST'
)
SELECT a.mac AS mac_a, b.mac AS mac_b, count(*) AS shared
FROM s a JOIN s b ON a.ssid = b.ssid AND a.mac < b.mac
GROUP BY a.mac, b.mac HAVING count(*) >= 3
"""

VENDOR_LOOKUP_SQL = PARSED_PROBES_SQL + """
SELECT d.mac, coalesce(max_by(v.vendor, v.bits), 'None') AS vendor
FROM (SELECT DISTINCT mac FROM parsed WHERE mac IS NOT NULL) d
LEFT JOIN (SELECT DISTINCT prefix, bits, vendor FROM mac_vendors) v
  ON lower(substr(d.mac, 1, v.bits // 4)) = lower(v.prefix)
GROUP BY d.mac
"""

PROBES_PER_HOUR_SQL = PARSED_PROBES_SQL + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS "rows", count(DISTINCT ts) AS probes,
       count(DISTINCT mac) AS devices, count(DISTINCT ssid) AS ssids
FROM parsed WHERE ts IS NOT NULL GROUP BY 1
"""

ARRIVAL_DELAYS_SQL = PARSED_PROBES_SQL + """
, timed AS (
  SELECT p.topic, p."partition",
         CAST(floor((epoch_us(CAST(m."timestamp" AS TIMESTAMP)) - epoch_us(p.ts)) / 1000000.0) AS BIGINT) AS delay
  FROM parsed p JOIN probe_messages m
    ON p.topic = m.topic AND p."partition" = m."partition" AND p."offset" = m."offset"
  WHERE p.ts IS NOT NULL
)
, plausible AS (
  SELECT *, CASE WHEN abs(delay) <= 30 * 86400 THEN delay END AS known FROM timed
)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE known IS NULL) AS implausible,
       count(*) FILTER (WHERE known > 3600) AS late, quantile_cont(known, 0.5) AS median_seconds,
       quantile_cont(known, 0.99) AS p99_seconds, max(known) AS max_seconds
FROM plausible GROUP BY topic, "partition"
"""

RANDOMIZED_DEVICES_SQL = PARSED_PROBES_SQL + """
SELECT vendor, count(DISTINCT mac) AS devices,
       count(DISTINCT mac) FILTER (WHERE regexp_full_match(mac, '[0-9a-fA-F]{12}')
                                   AND lower(substr(mac, 2, 1)) IN ('2', '3', '6', '7', 'a', 'b', 'e', 'f'))
         AS randomized
FROM parsed WHERE mac IS NOT NULL GROUP BY vendor
"""
