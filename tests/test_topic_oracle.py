"""Topic-side jobs against their expected-result SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, same_rows, tables
from probelens.plans import topic_jobs as tj

CASES = [
    (tj.parse_messages_job, tj.PARSED_MESSAGES_SQL),
    (tj.read_topic_messages, tj.TOPIC_TEXT_SQL),
    (tj.probes_of_device, tj.PROBES_OF_DEVICE_SQL),
    (tj.total_probes, tj.TOTAL_PROBES_SQL),
    (tj.directed_probes, tj.DIRECTED_PROBES_SQL),
    (tj.wildcard_probes, tj.WILDCARD_PROBES_SQL),
    (tj.total_probe_rows, tj.TOTAL_PROBE_ROWS_SQL),
    (tj.distinct_devices, tj.DISTINCT_DEVICES_SQL),
    (tj.distinct_ssids, tj.DISTINCT_SSIDS_SQL),
    (tj.distinct_vendors, tj.DISTINCT_VENDORS_SQL),
    (tj.dashboard_metrics, tj.DASHBOARD_METRICS_SQL),
    (tj.metric_payloads, tj.METRIC_PAYLOADS_SQL),
    (tj.devices_per_vendor, tj.DEVICES_PER_VENDOR_SQL),
    (tj.vendor_payloads, tj.VENDOR_PAYLOADS_SQL),
    (tj.directed_per_vendor, tj.DIRECTED_PER_VENDOR_SQL),
    (tj.vendor_ranking, tj.VENDOR_RANKING_SQL),
    (tj.devices_for_ssid, tj.DEVICES_FOR_SSID_SQL),
    (tj.ssids_for_device, tj.SSIDS_FOR_DEVICE_SQL),
    (tj.common_ssids, tj.COMMON_SSIDS_SQL),
    (tj.common_ssid_count, tj.COMMON_SSID_COUNT_SQL),
    (tj.top_ssids, tj.TOP_SSIDS_SQL),
    (tj.top_directed_ssids, tj.TOP_DIRECTED_SSIDS_SQL),
    (tj.devices_per_ssid, tj.DEVICES_PER_SSID_SQL),
    (tj.shared_network_pairs, tj.SHARED_NETWORK_PAIRS_SQL),
    (tj.vendor_lookup, tj.VENDOR_LOOKUP_SQL),
    (tj.probes_per_hour, tj.PROBES_PER_HOUR_SQL),
    (tj.arrival_delays, tj.ARRIVAL_DELAYS_SQL),
    (tj.randomized_devices, tj.RANDOMIZED_DEVICES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    d = tables(scale)
    expected = duck(d).execute(sql).fetchall()
    same_rows(rows_of(job(spark, d)), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, scale):
    d = tables(scale)
    exact = tj.dashboard_metrics(spark, d).first()
    pairs = [(tj.approx_total_probes, "probes", exact["probes"]),
             (tj.approx_distinct_devices, "devices", exact["devices"]),
             (tj.approx_distinct_ssids, "ssids", exact["ssids"]),
             (tj.approx_distinct_vendors, "vendors", exact["vendors"])]
    for job, col, truth in pairs:
        est = job(spark, d).first()[col]
        assert abs(est - truth) <= (1 if truth < 10 else 0.15 * truth), (job.__name__, est, truth)


def test_quoted_parse_equals_plain_parse_without_quotes(spark):
    d = tables("sf0.01")
    from pyspark.sql import functions as F
    plain = tj.parse_messages_job(spark, d)
    quoted = tj.parse_quoted_messages(spark, d)
    texts = tj.read_topic_messages(spark, d).where(~F.coalesce(F.col("value").contains('"'), F.lit(False)))
    keys = texts.select("topic", "partition", "offset")
    assert rows_of(plain.join(keys, ["topic", "partition", "offset"])) == \
        rows_of(quoted.join(keys, ["topic", "partition", "offset"]))
