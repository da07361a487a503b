"""Invariants of the topic aggregates on generated probe rows (nulls and repeats included)."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from probelens.operators import metrics as m
from probelens.operators import networks as n

SSIDS = st.sampled_from(["BROADCAST", "broadcast", "", "home", "cafe", "a,b", None])
VENDORS = st.sampled_from(["Apple", "None", "HTC", None])
MACS = st.sampled_from(["m1", "m2", "m3", "M1", None])
TIMES = st.one_of(st.none(), st.integers(0, 5))
ROWS = st.lists(st.tuples(TIMES, SSIDS, VENDORS, MACS), max_size=25)
SCHEMA = "ts timestamp, ssid string, vendor string, mac string"
EPOCH = datetime.datetime(2026, 3, 14)


def frame(spark, rows):
    data = [(None if t is None else EPOCH + datetime.timedelta(seconds=t), s, v, mc) for t, s, v, mc in rows]
    return spark.createDataFrame(data, SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_counts_match_brute_force(spark, rows):
    df = frame(spark, rows)
    directed = [r for r in rows if r[1] is not None and r[1] != "BROADCAST"]
    wildcard = [r for r in rows if r[1] == "BROADCAST"]
    got = m.dashboard_metrics(df).first()
    assert tuple(got) == (
        len({r[0] for r in rows if r[0] is not None}),
        len({r[0] for r in directed if r[0] is not None}),
        len({r[0] for r in wildcard if r[0] is not None}),
        len({r[3] for r in rows if r[3] is not None}),
        len({r[1] for r in rows if r[1] is not None}),
        len({r[2] for r in rows if r[2] is not None}))
    per_vendor = {r["vendor"]: r["devices"] for r in m.devices_per_vendor(df).collect()}
    assert sum(per_vendor.values()) == len({(r[2], r[3]) for r in rows})
    directed_rows = {r["vendor"]: r["probes"] for r in m.directed_per_vendor(df).collect()}
    assert sum(directed_rows.values()) == len(directed)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, a=MACS.filter(lambda x: x is not None), b=MACS.filter(lambda x: x is not None))
def test_common_networks_symmetric_and_exact(spark, rows, a, b):
    df = frame(spark, rows)
    ab = [r[0] for r in n.common_ssids(df, a, b).collect()]
    ba = [r[0] for r in n.common_ssids(df, b, a).collect()]
    sets = {mac: {r[1] for r in rows if r[3] == mac and r[1] is not None} for mac in (a, b)}
    assert ab == ba == sorted(sets[a] & sets[b], key=lambda s: s.encode())
    assert n.common_ssid_count(df, a, b).first()[0] == len(ab)
