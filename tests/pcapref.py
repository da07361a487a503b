"""A deliberately plain, byte-by-byte capture decoder used as the test oracle.

It reads the capture_files table with pyarrow and walks every file in Python,
following the same published pcap / radiotap / 802.11 layouts, without Spark.
"""

from __future__ import annotations

import datetime

import pyarrow.parquet as pq

EPOCH = datetime.datetime(1970, 1, 1)


def u32(b: bytes, at: int, little: bool) -> int:
    chunk = b[at:at + 4]
    return int.from_bytes(chunk, "little" if little else "big")


def header(buf: bytes):
    magic = buf[:4].hex()
    kinds = {"d4c3b2a1": (True, False), "a1b2c3d4": (False, False),
             "4d3cb2a1": (True, True), "a1b23c4d": (False, True)}
    if magic not in kinds:
        return None
    little, nanos = kinds[magic]
    link = u32(buf, 20, little) if len(buf) >= 24 else None
    return little, nanos, link


def records(buf: bytes):
    h = header(buf)
    if h is None or len(buf) < 24:
        return [], False
    little, nanos, _ = h
    out, pos = [], 24
    while pos + 16 <= len(buf):
        sec, sub, incl = u32(buf, pos, little), u32(buf, pos + 4, little), u32(buf, pos + 8, little)
        if pos + 16 + incl > len(buf):
            break
        micros = sec * 1_000_000 + (sub // 1000 if nanos else sub)
        out.append((micros, bytes(buf[pos + 16:pos + 16 + incl])))
        pos += 16 + incl
    return out, pos < len(buf)


def to_ts(micros: int) -> datetime.datetime:
    return EPOCH + datetime.timedelta(microseconds=micros)


def packets(tables_dir: str):
    """[(file, packet_no, ts, data)] of usable files."""
    t = pq.read_table(f"{tables_dir}/capture_files.parquet", columns=["path", "content"]).to_pylist()
    out = []
    for row in t:
        buf = row["content"] or b""
        h = header(buf)
        if h is None or h[2] != 127:
            continue
        recs, _ = records(buf)
        for no, (micros, data) in enumerate(recs, start=1):
            out.append((row["path"], no, to_ts(micros), data))
    return out


def frames(tables_dir: str):
    out = []
    for f, no, ts, data in packets(tables_dir):
        if len(data) < 4:
            continue
        rt = data[2] | (data[3] << 8)
        if len(data) < rt + 2:
            continue
        fc = data[rt]
        out.append((f, no, ts, data, rt, (fc >> 2) & 3, fc >> 4))
    return out


def probe_frames(tables_dir: str):
    return [r for r in frames(tables_dir) if r[5] == 0 and r[6] == 4 and len(r[3]) >= r[4] + 24]


def ssid_of(data: bytes, rt: int, ascii_only: bool = False):
    """(ssid or None, reason or None)."""
    at = rt + 24
    if len(data) < at + 2:
        return None, "no_element"
    if data[at] != 0:
        return None, "not_ssid"
    n = data[at + 1]
    if len(data) < at + 2 + n:
        return None, "cut"
    raw = data[at + 2:at + 2 + n]
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, "bad_utf8"
    if ascii_only and any(b >= 0x80 for b in raw):
        return None, None
    return text, None


def extracted(tables_dir: str, ascii_only: bool = False):
    out = []
    for f, no, ts, data, rt, _, _ in probe_frames(tables_dir):
        mac = data[rt + 10:rt + 16].hex()
        ssid, _ = ssid_of(data, rt, ascii_only)
        out.append((f, no, ts, mac, ssid))
    return out


def rejected(tables_dir: str):
    out = []
    for f, no, ts, data, rt, _, _ in probe_frames(tables_dir):
        ssid, reason = ssid_of(data, rt)
        if ssid is None:
            out.append((f, no, ts, data[rt + 10:rt + 16].hex(), reason))
    return out


def vendor_table(tables_dir: str):
    rows = pq.read_table(f"{tables_dir}/mac_vendors.parquet").to_pylist()
    return {(r["prefix"].lower(), r["bits"]): r["vendor"] for r in rows}


def vendor_of(mac: str, table) -> str:
    best = None
    for (prefix, bits), vendor in table.items():
        if mac.lower()[: bits // 4] == prefix and (best is None or bits > best[0]):
            best = (bits, vendor)
    return best[1] if best else "None"


def probes(tables_dir: str):
    """[(file, packet_no, ts, ssid, vendor, mac)] as ingestion defines them."""
    table = vendor_table(tables_dir)
    cache = {}
    out = []
    for f, no, ts, mac, ssid in extracted(tables_dir):
        if ssid is None:
            continue
        if mac not in cache:
            cache[mac] = vendor_of(mac, table)
        out.append((f, no, ts, ssid if ssid != "" else "BROADCAST", cache[mac], mac))
    return out
