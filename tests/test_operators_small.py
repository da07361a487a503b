"""Operators on hand-sized probes with known answers, and against brute force."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from probelens.operators import metrics as m
from probelens.operators import networks as n
from probelens.operators import timeline as tl
from probelens.operators.lookup import with_vendor
from probelens.operators.ordering import number_rows
from probelens.operators.pairs import shared_network_pairs

# Eleven invented probes: lines 3-4 and 6-7 share a timestamp, line 11 follows
# an empty hour.  Columns: epoch seconds, ssid, vendor, mac.
LINES = """100.000000,BROADCAST,Apple,a00000000001
100.500000,home,Apple,a00000000001
101.000000,cafe,Apple,a00000000001
101.000000,home,SamsungE,a00001000002
103.000000,cafe,SamsungE,a00001000002
104.000000,home,Apple,a00000000001
104.000000,BROADCAST,None,a00004000003
110.000000,lab,VendorA,a00002000004
111.000000,BROADCAST,Apple,a00000000005
112.000000,gym,SamsungE,a00001000002
7300.000000,BROADCAST,None,a00004000003"""

# Invented registry: a00004 is missing on purpose; the /28 and /36 rows lie
# inside /24 blocks so only a longest-prefix match gets them right.
VENDORS = [("a00000", 24, "Apple"), ("a00001", 24, "SamsungE"), ("a00002", 24, "VendorA"),
           ("a00003", 24, "Nokia"), ("a00005", 24, "HTC"), ("a00006", 24, "Sony"),
           ("a00007", 24, "Rim"), ("a00008", 24, "VendorB"), ("a00009", 24, "VendorC"),
           ("a000011", 28, "VendorD"), ("a00002200", 36, "VendorE"), ("a00002200", 36, "VendorE")]


@pytest.fixture(scope="module")
def probes(spark):
    rows = []
    for i, line in enumerate(LINES.splitlines(), start=1):
        t, ssid, vendor, mac = line.split(",")
        ts = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=float(t))
        rows.append(("f", i, ts, ssid, vendor, mac))
    return spark.createDataFrame(rows, "file string, packet_no bigint, ts timestamp, ssid string, "
                                       "vendor string, mac string")


def dev(mac):
    return mac[-1]


def test_counts(probes):
    assert m.total_probes(probes).first()[0] == 9
    assert m.directed_probes(probes).first()[0] == 6
    assert m.wildcard_probes(probes).first()[0] == 4
    by_row = [f(probes, by="row").first()[0] for f in (m.total_probes, m.directed_probes, m.wildcard_probes)]
    assert by_row == [11, 7, 4]
    row = m.dashboard_metrics(probes).first()
    assert tuple(row) == (9, 6, 4, 5, 5, 4)


def test_vendor_tables(probes):
    assert dict(m.devices_per_vendor(probes).collect()) == {"Apple": 2, "None": 1, "SamsungE": 1, "VendorA": 1}
    assert dict(m.directed_per_vendor(probes).collect()) == {"Apple": 3, "SamsungE": 3, "VendorA": 1}
    assert dict(m.vendor_buckets(probes).collect()) == {"Apple": 2, "SamsungE": 1, "Others": 2}
    assert [tuple(r) for r in m.others_running_total(probes).orderBy("vendor").collect()] == \
        [("None", 1), ("VendorA", 2)]
    ranked = [tuple(r) for r in m.vendor_ranking(probes).orderBy("rank").collect()]
    assert ranked == [(1, "Apple", 2), (2, "None", 1), (3, "SamsungE", 1), (4, "VendorA", 1)]


def test_networks(probes):
    assert sorted(dev(r[0]) for r in n.devices_for_ssid(probes, "home").collect()) == ["1", "2"]
    assert sorted(r[0] for r in n.ssids_for_device(probes, "a00000000001").collect()) == \
        ["BROADCAST", "cafe", "home"]
    assert [r[0] for r in n.common_ssids(probes, "a00000000001", "a00001000002").collect()] == ["cafe", "home"]
    assert [r[0] for r in n.common_ssids(probes, "a00000000001", "a00004000003").collect()] == ["BROADCAST"]
    assert n.common_ssid_count(probes, "a00000000001", "a00001000002").first()[0] == 2
    assert n.common_ssid_count(probes, "a00000000001", "nobody").first()[0] == 0
    pnl = {dev(r[0]): r[1] for r in n.preferred_networks(probes).collect()}
    assert pnl == {"1": ["home", "cafe", "home"], "2": ["home", "cafe", "gym"], "4": ["lab"]}
    sizes = {dev(r[0]): len(r[1]) for r in n.device_history(probes).collect()}
    assert sizes == {"1": 4, "2": 3, "3": 2, "4": 1, "5": 1}
    sizes = {r[0]: len(r[1]) for r in n.ssid_history(probes).collect()}
    assert sizes == {"BROADCAST": 4, "home": 3, "cafe": 2, "lab": 1, "gym": 1}
    chunks = n.ssid_history(probes, per_file=True).collect()
    assert {(r[0], r[1]) for r in chunks} == {(s, "f") for s in sizes}


def test_rankings(probes):
    top = [tuple(r) for r in m.top_ssids(probes).orderBy("rank").collect()]
    assert top == [(2, "home", 3), (3, "cafe", 2), (4, "lab", 1), (5, "gym", 1)]
    top = [tuple(r) for r in m.top_directed_ssids(probes, k=2).orderBy("rank").collect()]
    assert top == [(1, "home", 3), (2, "cafe", 2)]


def test_timeline(probes):
    firsts = sorted(r["packet_no"] for r in tl.first_per_timestamp(probes).collect())
    assert firsts == [1, 2, 3, 5, 6, 8, 9, 10, 11]
    gaps = [r[1] for r in tl.interarrival_gaps(probes).orderBy("ts").collect()]
    assert gaps == [0.5, 0.5, 2, 1, 6, 1, 1, 7188, 0]
    # A clock that starts in 1970, as a sensor without a battery has, only adds its own gap.
    early = probes.limit(1).withColumn("ts", F.timestamp_micros(F.lit(0)))
    assert [r[1] for r in tl.interarrival_gaps(probes.union(early)).orderBy("ts").collect()][1:] == gaps
    gaps = [r[1] for r in tl.interarrival_gaps(probes, speed=10).orderBy("ts").collect()]
    assert gaps == pytest.approx([0.05, 0.05, 0.2, 0.1, 0.6, 0.1, 0.1, 718.8, 0])
    seq = [r["packet_no"] for r in tl.chronological(probes).orderBy("seq").collect()]
    assert seq == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]


def test_with_vendor_longest_prefix(spark):
    macs = spark.createDataFrame([(m,) for m in ["a00000000001", "A00001FFFFFF", "a00004000003",
                                                  "a00001100000", "a00002200abc", "a00002300abc", "Apple"]],
                                 "mac string")
    vendors = spark.createDataFrame(VENDORS, "prefix string, bits int, vendor string")
    got = dict(with_vendor(macs, vendors).collect())
    assert got == {"a00000000001": "Apple", "A00001FFFFFF": "SamsungE", "a00004000003": "None",
                   "a00001100000": "VendorD", "a00002200abc": "VendorE", "a00002300abc": "VendorA",
                   "Apple": "None"}


def test_number_rows_with_a_hot_key(spark):
    # A third of the rows share one timestamp; numbering must still be a total order.
    rnd = random.Random(3)
    rows = [(rnd.choice([5, 5, 5, 1, 2, 3, 4, 6, 7]), f"f{rnd.randint(0, 3)}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "t long, file string, no long").repartition(7)
    got = [(r["seq"], r["t"], r["file"], r["no"]) for r in number_rows(df, ["t", "file", "no"]).collect()]
    expected = [(i + 1,) + r for i, r in enumerate(sorted(rows))]
    assert sorted(got) == expected


def test_shared_pairs_against_brute_force(spark):
    rnd = random.Random(11)
    nets = [f"n{i}" for i in range(12)]
    rows = []
    for d in range(60):
        # Popular networks get most requests, so prefix groups are skewed.
        for _ in range(rnd.randint(0, 8)):
            ssid = rnd.choice(nets[:3]) if rnd.random() < 0.5 else rnd.choice(nets)
            rows.append((f"d{d:02d}", ssid))
    rows += [(None, "n1"), ("d01", "BROADCAST"), ("d02", "BROADCAST"), ("d03", None)]
    df = spark.createDataFrame(rows, "mac string, ssid string")
    sets = {}
    for mac, ssid in rows:
        if mac is not None and ssid is not None and ssid != "BROADCAST":
            sets.setdefault(mac, set()).add(ssid)
    for t in (1, 2, 3, 4):
        expected = sorted((a, b, len(sets[a] & sets[b])) for a, b in itertools.combinations(sorted(sets), 2)
                          if len(sets[a] & sets[b]) >= t)
        got = sorted(tuple(r) for r in shared_network_pairs(df, t).collect())
        assert got == expected, t


def test_shared_pairs_in_blocks_and_of_devices_with_many_networks(spark, monkeypatch):
    from probelens.operators import pairs
    monkeypatch.setattr(pairs, "BLOCK_DEVICES", 4)
    monkeypatch.setattr(pairs, "CARRIED_NETWORKS", 5)
    test_shared_pairs_against_brute_force(spark)


def test_shared_pairs_are_not_shuffled(spark):
    rows = [(f"d{d:03d}", f"n{i}") for d in range(200) for i in range(4)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        pairs = shared_network_pairs(spark.createDataFrame(rows, "mac string, ssid string"))
        assert len(pairs.collect()) == 200 * 199 // 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    def shuffled(plan):
        inner = [getattr(plan, name)() for name, kind in (("executedPlan", "AdaptiveSparkPlanExec"), ("plan", "QueryStageExec"))
                 if plan.getClass().getSimpleName().endswith(kind)]
        children = inner or [plan.children().apply(i) for i in range(plan.children().size())]
        written = plan.metrics().get("shuffleRecordsWritten")
        return max([written.get().value() if written.isDefined() else 0, *map(shuffled, children)])

    assert 0 < shuffled(pairs._jdf.queryExecution().executedPlan()) <= len(rows)


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "file string, packet_no bigint, ts timestamp, ssid string, "
                                      "vendor string, mac string")
    assert tl.interarrival_gaps(empty).count() == 0
    assert tl.chronological(empty).count() == 0
    assert tl.first_per_timestamp(empty).count() == 0
    assert m.top_ssids(empty).count() == 0
    assert m.vendor_ranking(empty).count() == 0
    assert tuple(m.dashboard_metrics(empty).first()) == (0, 0, 0, 0, 0, 0)
    assert shared_network_pairs(empty).count() == 0
    assert n.common_ssid_count(empty, "a", "b").first()[0] == 0
    assert n.device_history(empty).count() == 0
    no_registry = spark.createDataFrame([], "prefix string, bits int, vendor string")
    macs = spark.createDataFrame([("a00000000001",)], "mac string")
    assert [tuple(r) for r in with_vendor(macs, no_registry).collect()] == [("a00000000001", "None")]


def test_topic_reports_on_rows_counted_by_hand(spark):
    from probelens.operators import metrics, quality
    # Seconds of event and append time, network, vendor and device, all made up.
    rows = [(0, 5, "a", "Apple", "021111111111"), (0, 4000, "a", "Apple", "001111111111"), (3599, 3600, "BROADCAST", "Apple", "021111111111"),
            (3600, 3610, "b", None, "not a mac"), (-1, 100 * 86_400, "b", "Sony", "0a1111111111"), (None, 7, None, None, None)]
    table = spark.createDataFrame(rows, "at long, append long, ssid string, vendor string, mac string").selectExpr(
        "'t' topic", "0 partition", "timestamp_seconds(at) ts", "timestamp_seconds(append) timestamp", "ssid", "vendor", "mac", "'x' value")

    def got(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    hours = quality.probes_per_hour(table).selectExpr("unix_seconds(hour)", "rows", "probes", "devices", "ssids")
    assert got(hours) == [(-3600, 1, 1, 1, 1), (0, 3, 2, 2, 2), (3600, 1, 1, 1, 1)]
    delays = quality.arrival_delays(table).selectExpr("* except (p99_seconds)", "round(p99_seconds, 3)")
    assert got(delays) == [("t", 0, 5, 1, 1, 7.5, 4000, 3880.3)]
    assert got(quality.randomized_devices(table)) == [("Apple", 2, 1), ("Sony", 1, 1), (None, 1, 0)]
    assert got(metrics.total_probe_rows(table)) == [(6, 4, 1)]
    assert got(metrics.dashboard_metrics(table)) == [(4, 3, 1, 4, 3, 2)]
    assert got(metrics.devices_per_ssid(table)) == [("BROADCAST", 1), ("a", 2), ("b", 2)]
    assert got(metrics.by_key(table, mac="021111111111").select("ssid")) == [("BROADCAST",), ("a",)]
