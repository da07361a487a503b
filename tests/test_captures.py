"""Capture-side jobs against the plain Python decoder in pcapref, on whole tables."""

from __future__ import annotations

import collections
import datetime

import pytest

import pcapref
from conftest import rows_of, same_rows, tables
from probelens.plans import capture_jobs as cj

SCALES = ["sf0.01", "odd"]
NAMED = ("Apple", "SamsungE", "Nokia", "HTC", "Sony", "Rim")


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    d = tables(request.param)
    return d, pcapref.probes(d)


def test_read_captures(spark, case):
    d, _ = case
    same_rows(rows_of(cj.read_captures(spark, d)), pcapref.packets(d))


def test_decode_and_probe_frames(spark, case):
    d, _ = case
    same_rows(rows_of(cj.decode_frames(spark, d)), pcapref.frames(d))
    same_rows(rows_of(cj.probe_frames(spark, d)), pcapref.probe_frames(d))


def test_extract_probes_utf8_and_ascii(spark, case):
    d, _ = case
    same_rows(rows_of(cj.extract_probes(spark, d)), pcapref.extracted(d))
    ascii_rows = rows_of(cj.extract_probes_ascii(spark, d))
    same_rows(ascii_rows, pcapref.extracted(d, ascii_only=True))
    assert all(r[4] is None or r[4].isascii() for r in ascii_rows)


def test_rejected_and_valid_cover_probe_frames(spark, case):
    d, probes = case
    rej = rows_of(cj.rejected_probes(spark, d))
    same_rows(rej, pcapref.rejected(d))
    keys = {(r[0], r[1]) for r in rej} | {(p[0], p[1]) for p in probes}
    assert len(keys) == len(rej) + len(probes) == len(pcapref.probe_frames(d))


def test_ingest_captures(spark, case):
    d, probes = case
    same_rows(rows_of(cj.ingest_captures(spark, d)), probes)


def test_capture_file_check(spark, case):
    d, probes = case
    import pyarrow.parquet as pq
    per_file = collections.Counter(p[0] for p in probes)
    rej = collections.Counter(r[0] for r in pcapref.rejected(d))
    expected = []
    for row in pq.read_table(f"{d}/capture_files.parquet", columns=["path", "content"]).to_pylist():
        buf = row["content"] or b""
        h = pcapref.header(buf)
        if h is None:
            expected.append((row["path"], None, None, None, False, None, None, 0, 0))
            continue
        little, nanos, link = h
        recs, trunc = pcapref.records(buf)
        usable = link == 127
        expected.append((row["path"], "little" if little else "big", "ns" if nanos else "us", link,
                         usable, len(recs), trunc if len(buf) >= 24 else len(buf) > 0,
                         per_file[row["path"]] if usable else 0, rej[row["path"]] if usable else 0))
    same_rows(rows_of(cj.capture_file_check(spark, d)), expected)


def _devices_per_vendor(probes):
    macs = collections.defaultdict(set)
    for p in probes:
        macs[p[4]].add(p[5])
    return {v: len(m) for v, m in macs.items()}


def test_vendor_reports(spark, case):
    d, probes = case
    per_vendor = _devices_per_vendor(probes)
    same_rows(rows_of(cj.offline_vendor_report(spark, d)), list(per_vendor.items()))
    buckets = collections.Counter()
    for v, n in per_vendor.items():
        buckets[v if v in NAMED else "Others"] += n
    same_rows(rows_of(cj.vendor_buckets(spark, d)), [(k, v) for k, v in buckets.items() if v > 0])
    running, total = [], 0
    for v in sorted((v for v in per_vendor if v not in NAMED), key=lambda s: s.encode()):
        total += per_vendor[v]
        running.append((v, total))
    same_rows(rows_of(cj.others_running_total(spark, d)), running)
    assert total == buckets["Others"]


def test_ssid_popularity_and_ranking(spark, case):
    d, probes = case
    counts = collections.Counter(p[3] for p in probes)
    same_rows(rows_of(cj.ssid_popularity(spark, d)), list(counts.items()))
    order = sorted(counts.items(), key=lambda kv: (-kv[1], [-b for b in kv[0].encode()] + [1]))
    expected = [(i + 1, s, n) for i, (s, n) in enumerate(order)][1:5]
    same_rows(rows_of(cj.offline_ssid_ranking(spark, d)), expected)


def _arrival(probes):
    return sorted(probes, key=lambda p: (p[0].encode(), p[1]))


def test_histories(spark, case):
    d, probes = case
    pnl, dev, net = collections.defaultdict(list), collections.defaultdict(list), collections.defaultdict(list)
    for f, no, ts, ssid, vendor, mac in _arrival(probes):
        if ssid != "BROADCAST":
            pnl[mac].append(ssid)
        dev[mac].append((ts, ssid, vendor))
        net[ssid].append((ts, mac))
    same_rows(rows_of(cj.preferred_networks(spark, d)), [(k, v) for k, v in pnl.items()])
    same_rows(rows_of(cj.device_history(spark, d)), [(k, v) for k, v in dev.items()])
    same_rows(rows_of(cj.ssid_history(spark, d)), [(k, v) for k, v in net.items()])


def test_timeline(spark, case):
    d, probes = case
    firsts = {}
    for p in _arrival(probes):
        firsts.setdefault(p[2], p)
    same_rows(rows_of(cj.first_per_timestamp(spark, d)),
              [(p[2], p[0], p[1], p[3], p[4], p[5]) for p in firsts.values()])
    stamps = sorted(firsts)
    gaps = [(t, (stamps[i + 1] - t) / datetime.timedelta(seconds=1) if i + 1 < len(stamps) else 0.0)
            for i, t in enumerate(stamps)]
    same_rows(rows_of(cj.interarrival_gaps(spark, d)), gaps)
    chrono = sorted(probes, key=lambda p: (p[2], p[0].encode(), p[1]))
    same_rows(rows_of(cj.chronological_probes(spark, d)),
              [(i + 1, p[2], p[0], p[1], p[3], p[4], p[5]) for i, p in enumerate(chrono)])


def _epoch_text(ts):
    micros = (ts - pcapref.EPOCH) // datetime.timedelta(microseconds=1)
    return f"{micros // 1_000_000}.{micros % 1_000_000:06d}"


def test_publish_messages(spark, case):
    d, probes = case
    chrono = sorted(probes, key=lambda p: (p[2], p[0].encode(), p[1]))
    expected = [(i + 1, f"{_epoch_text(p[2])},{p[3]},{p[4]},{p[5]}") for i, p in enumerate(chrono)]
    same_rows(rows_of(cj.publish_capture_probes(spark, d)), expected)
    firsts = {}
    for p in _arrival(probes):
        firsts.setdefault(p[2], p)
    ordered = [firsts[t] for t in sorted(firsts)]
    expected = [(i + 1, f"{_epoch_text(p[2])},{p[3]},{p[4]},{p[5]}") for i, p in enumerate(ordered)]
    same_rows(rows_of(cj.publish_first_per_timestamp(spark, d)), expected)
