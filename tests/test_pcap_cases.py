"""Capture decoding on small pcap files built here, one odd case per packet.

All packets and files are made up for the test.
"""

from __future__ import annotations

import datetime
import struct

import pytest

from probelens.operators.ingest import (decode_frames, extract_probes, ingest_probes, probe_frames,
                                        rejected_probes)
from probelens.sources.captures import CAPTURE_FILE_SCHEMA, check_files, split_packets

RT8 = bytes.fromhex("0000080000000000")
RT9 = bytes.fromhex("000009000200000000")
SRC = bytes.fromhex("a00000000001")


def frame(fc: str, elements: str, radiotap: bytes = RT8) -> bytes:
    header = bytes.fromhex(fc) + b"\x00\x00" + b"\xff" * 6 + SRC + b"\xff" * 6 + b"\x00\x00"
    return radiotap + header + bytes.fromhex(elements)


# (name, packet bytes, expected ssid or reject reason); None when not a probe frame.
PACKETS = [
    ("directed", frame("4000", "0004686f6d65"), "home"),
    ("wildcard", frame("4000", "0000010182"), ""),
    ("longer radiotap", frame("4000", "00036c6162", RT9), "lab"),
    ("non-ascii", frame("4000", "0005636166c3a9"), "café"),
    ("retry bit", frame("4008", "000367796d"), "gym"),
    ("bad utf8", frame("4000", "0002ff41"), "bad_utf8"),
    ("no element", frame("4000", ""), "no_element"),
    ("half element", frame("4000", "00"), "no_element"),
    ("cut element", frame("4000", "00086162"), "cut"),
    ("not ssid", frame("4000", "010102"), "not_ssid"),
    ("beacon", frame("8000", ""), None),
    ("data subtype 4", frame("4800", ""), None),
    ("radiotap past end", bytes.fromhex("0000ff0000000000") + b"\x40\x00", None),
    ("three bytes", b"\x00\x00\x08", None),
]


def pcap(records, little=True, nanos=False, link=127, cut=False) -> bytes:
    e = "<" if little else ">"
    magic = {(True, False): "d4c3b2a1", (False, False): "a1b2c3d4",
             (True, True): "4d3cb2a1", (False, True): "a1b23c4d"}[(little, nanos)]
    out = bytes.fromhex(magic) + struct.pack(e + "HHiIII", 2, 4, 0, 0, 65535, link)
    for i, data in enumerate(records):
        sub = (i * 1001 + 7) * (1000 if nanos else 1) + (999 if nanos else 0)
        out += struct.pack(e + "IIII", 1773446400 + i, sub, len(data), len(data)) + data
    if cut:
        out += struct.pack(e + "IIII", 1773446500, 0, 40, 40) + b"\x00" * 10
    return out


@pytest.fixture(scope="module")
def files(spark):
    datas = [p[1] for p in PACKETS]
    rows = [
        ("file:/cap/a.pcap0", pcap(datas)),
        ("file:/cap/b-big.pcap", pcap(datas, little=False)),
        ("file:/cap/c-ns.pcap1", pcap(datas, nanos=True, cut=True)),
        ("file:/cap/d-link105.pcap", pcap(datas, link=105)),
        ("file:/cap/e-header.pcap", pcap([])),
        ("file:/cap/f-empty.pcap", b""),
        ("file:/cap/g-notes.txt", b"not a capture\n"),
    ]
    when = datetime.datetime(2026, 3, 21, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(p, when, len(c), c) for p, c in rows], CAPTURE_FILE_SCHEMA)


def test_records_and_times(files):
    packets = split_packets(files).collect()
    per_file = {}
    for r in packets:
        per_file.setdefault(r["file"], []).append(r)
    assert set(per_file) == {"file:/cap/a.pcap0", "file:/cap/b-big.pcap", "file:/cap/c-ns.pcap1"}
    for rows in per_file.values():
        assert [r["packet_no"] for r in sorted(rows, key=lambda r: r["packet_no"])] == list(range(1, len(PACKETS) + 1))
    a = {r["packet_no"]: r for r in per_file["file:/cap/a.pcap0"]}
    c = {r["packet_no"]: r for r in per_file["file:/cap/c-ns.pcap1"]}
    assert a[3]["ts"] == datetime.datetime(2026, 3, 14, 0, 0, 2, 2009)
    assert c[3]["ts"] == a[3]["ts"]
    assert a[1]["data"] == PACKETS[0][1]


def test_frames_probes_and_rejects(files):
    frames = decode_frames(split_packets(files, header_fields=True))
    probes = probe_frames(frames)
    kept = {(r["file"], r["packet_no"]) for r in probes.collect()}
    expected_probe_nos = {i + 1 for i, p in enumerate(PACKETS) if p[2] is not None}
    assert {no for f, no in kept if f == "file:/cap/a.pcap0"} == expected_probe_nos
    dropped = {r["packet_no"] for r in frames.collect() if r["file"] == "file:/cap/a.pcap0"}
    assert 13 not in dropped and 14 not in dropped
    ssids = {r["packet_no"]: r["ssid"] for r in extract_probes(probes).collect() if r["file"] == "file:/cap/b-big.pcap"}
    reasons = {r["packet_no"]: r["reason"] for r in rejected_probes(probes).collect()
               if r["file"] == "file:/cap/b-big.pcap"}
    for i, (_, _, want) in enumerate(PACKETS, start=1):
        if want in ("bad_utf8", "no_element", "cut", "not_ssid"):
            assert ssids[i] is None and reasons[i] == want
        elif want is not None:
            assert ssids[i] == want and i not in reasons
    ascii_ssids = {r["packet_no"]: r["ssid"] for r in extract_probes(probes, "ascii").collect()
                   if r["file"] == "file:/cap/a.pcap0"}
    assert ascii_ssids[4] is None and ascii_ssids[1] == "home"


def test_ingest_and_file_check(spark, files):
    # Made-up registry: the /36 row lies inside the /24 block.
    vendors = spark.createDataFrame([("a00000", 24, "BlockReg"), ("a00000000", 36, "Tiny"),
                                     ("a00000000", 36, "Tiny")], "prefix string, bits int, vendor string")
    probes = ingest_probes(files, vendors).collect()
    assert len(probes) == 3 * 5
    assert {r["vendor"] for r in probes} == {"Tiny"}
    assert sorted({r["ssid"] for r in probes}) == ["BROADCAST", "café", "gym", "home", "lab"]
    report = {r["path"]: r for r in check_files(files).collect()}
    assert (report["file:/cap/b-big.pcap"]["byte_order"], report["file:/cap/c-ns.pcap1"]["precision"]) == ("big", "ns")
    assert report["file:/cap/c-ns.pcap1"]["truncated"] and not report["file:/cap/a.pcap0"]["truncated"]
    assert report["file:/cap/d-link105.pcap"]["link_type"] == 105 and not report["file:/cap/d-link105.pcap"]["usable"]
    assert report["file:/cap/e-header.pcap"]["records"] == 0 and report["file:/cap/e-header.pcap"]["usable"]
    assert report["file:/cap/f-empty.pcap"]["byte_order"] is None and not report["file:/cap/f-empty.pcap"]["usable"]
    assert report["file:/cap/g-notes.txt"]["records"] is None


def test_plain_packets_decode_like_the_splitter_fields(files):
    fast = probe_frames(decode_frames(split_packets(files, header_fields=True)))
    plain = probe_frames(decode_frames(split_packets(files)))
    cols = ["file", "packet_no", "radiotap_len", "frame_type", "frame_subtype"]
    assert sorted(map(tuple, fast.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
    key = ["file", "packet_no", "ssid"]
    assert sorted(map(tuple, extract_probes(fast).select(*key).collect()), key=repr) == \
        sorted(map(tuple, extract_probes(plain).select(*key).collect()), key=repr)
    reasons = ["file", "packet_no", "reason"]
    assert sorted(map(tuple, rejected_probes(fast).select(*reasons).collect())) == \
        sorted(map(tuple, rejected_probes(plain).select(*reasons).collect()))


def test_spread_files_only_when_under_partitioned(spark, files):
    from probelens.sources.captures import spread_files
    parallelism = spark.sparkContext.defaultParallelism
    few = files.coalesce(1)
    spread = spread_files(few)
    assert spread.rdd.getNumPartitions() == parallelism
    assert sorted(r["path"] for r in spread.collect()) == sorted(r["path"] for r in files.collect())
    many = files.repartition(parallelism * 2)
    assert spread_files(many) is many
