"""Visits, transmissions, clean probes and footfall against plain Python versions."""

from __future__ import annotations

import datetime
import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from conftest import rows_of, same_rows, tables
from probelens.plans import stream_jobs as sj
from probelens.plans import topic_jobs as tj

EPOCH = datetime.datetime(1970, 1, 1)
PROBES = "ts timestamp, ssid string, vendor string, mac string"


def at(seconds: float) -> datetime.datetime:
    return EPOCH + datetime.timedelta(seconds=seconds)


def plain_visits(rows, gap):
    """(mac, start, end, probes, networks) of rows (ts, ssid, vendor, mac), by one pass in time order."""
    found = []
    for ts, ssid, _, mac in sorted((r for r in rows if r[0] and r[3]), key=lambda r: (r[3], r[0])):
        if not found or found[-1][0] != mac or ts - found[-1][2] >= gap:
            found.append([mac, ts, ts, 0, set()])
        found[-1][2], found[-1][3] = ts, found[-1][3] + 1
        found[-1][4] |= {ssid} - {None, "BROADCAST"}
    return [(m, a, b, n, len(names)) for m, a, b, n, names in found]


def made_up_probes(seed: int, n: int = 600, span: int = 4 * 86400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = rng.randrange(-86400, span)  # some before 1970
        mac = rng.choice(["a00000000001", "a00000000002", "a00000000003", None])
        for k in range(rng.randrange(1, 4)):
            rows.append((at(start + k * rng.choice([0, 60, 1799.999999, 1800])), rng.choice(["home", "cafe", "BROADCAST", None]), "Apple", mac))
    return rows + [(None, "home", "Apple", "a00000000001")]


MESSAGES = "topic string, partition int, offset bigint, timestamp timestamp, value string"
# Made up for the test: names with commas, a probe sent again, and damaged lines.
LINES = ["10.5,home,Apple,a00000000001", "10.5,home,Apple,A00000000001", "11,a,b,,Apple,a00000000002", "12,,None,a00000000003",
         None, "", "13,home", "oops,home,Apple,a00000000001", "14,home,Apple,a0000000000", "15,home,,a00000000001"]


def made_up_messages(spark, lines):
    return spark.createDataFrame([("t", 0, i, at(100 + i), line) for i, line in lines], MESSAGES)


def made_up_records(spark, lines):
    return made_up_messages(spark, lines).withColumn("value", F.col("value").cast("binary"))


def test_loaded_topic_accounts_for_every_record(spark, scratch):
    d = tables("odd")
    probes = tj.load_topic_probes(spark, d, scratch)
    copies = probes.agg(F.sum("copies")).first()[0]
    assert copies + spark.read.parquet(f"{scratch}/quarantine").count() == spark.read.parquet(f"{d}/probe_messages.parquet").count()


def test_streamed_visits_equal_the_batch_ones(spark):
    d = tables("odd")
    same_rows(rows_of(sj.stream_device_visits(spark, d)), rows_of(tj.device_visits(spark, d)))


def test_streamed_occupancy_counts_every_visit(spark):
    d, quarter = tables("sf0.001"), 900
    devices, arrivals, departures = {}, {}, {}
    for mac, start, end in tj.device_visits(spark, d).selectExpr("mac", "unix_micros(visit_start)", "unix_micros(visit_end)").collect():
        first, last = start // (quarter * 10**6), end // (quarter * 10**6)
        arrivals[first], departures[last] = arrivals.get(first, 0) + 1, departures.get(last, 0) + 1
        for slot in range(first, last + 1):
            devices.setdefault(slot, set()).add(mac)
    got = sj.stream_occupancy(spark, d).selectExpr("unix_seconds(slot) div 900", "devices", "arrivals", "departures").collect()
    same_rows([tuple(r) for r in got], [(s, len(m), arrivals.get(s, 0), departures.get(s, 0)) for s, m in devices.items()])


def test_finished_visits_are_those_that_no_late_probe_can_change(spark):
    d = tables("sf0.001")
    visits = tj.device_visits(spark, d)
    newest = visits.agg(F.max("visit_end")).first()[0]
    final = visits.where(F.col("visit_end") + F.expr("INTERVAL 30 MINUTES") <= F.lit(newest) - F.expr("INTERVAL 2 DAYS"))
    same_rows(rows_of(sj.stream_finished_visits(spark, d)), rows_of(final))
    assert 0 < final.count() < visits.count()
