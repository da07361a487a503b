"""Column expressions over raw 802.11 packet bytes.

Positions are 1-based, as in ``substring``.  ``data`` holds one captured
packet: a radiotap header of length ``L`` (little-endian bytes 3-4) followed by
the 802.11 frame.  Everything here stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 802.11 management frame layout after the radiotap header: frame control (2),
# duration (2), addr1 (6), addr2 = transmitter (6), addr3 (6), sequence (2);
# tagged elements start right after these 24 bytes.
MGMT_HEADER_LEN = 24
ADDR2_OFFSET = 11
ELEMENT_SSID = 0
FRAME_TYPE_MANAGEMENT = 0
SUBTYPE_PROBE_REQUEST = 4


def byte_at(data: Column, pos: Column | int) -> Column:
    """Unsigned value of the byte at 1-based ``pos`` (NULL past the end)."""
    pos = pos if isinstance(pos, Column) else F.lit(pos)
    piece = F.substring(data, pos, F.lit(1))
    return F.when(F.length(data) >= pos, F.conv(F.hex(piece), 16, 10).cast("int"))


def radiotap_len(data: Column) -> Column:
    """Radiotap header length: bytes 3-4, little-endian."""
    return byte_at(data, 3) + byte_at(data, 4) * 256


def antenna_signal(data: Column, rt_len: Column) -> Column:
    """Signal strength in dBm from the radiotap header; NULL if the header has none or ends before it.

    Fields lie in the order of their bits in the presence word, each aligned to
    its size.  Before the signal (bit 5) may come the clock (bit 0, 8 bytes),
    flags and rate (1 byte each), channel (4 bytes, aligned to 2) and hopping
    (2 bytes).  Bit 31 announces another presence word; up to four are read.
    """
    present = byte_at(data, 5)

    def has(bit: int) -> Column:
        return F.shiftright(present, bit).bitwiseAND(1)

    def aligned(at: Column, size: int) -> Column:
        return at + F.pmod(-at, F.lit(size))

    more = [F.coalesce(byte_at(data, 8 + 4 * i) >= 128, F.lit(False)) for i in range(3)]
    words = F.when(~more[0], 1).when(~more[1], 2).when(~more[2], 3).otherwise(4)
    clock = F.when(has(0) == 1, aligned(4 + 4 * words, 8) + 8).otherwise(4 + 4 * words)
    rate = clock + has(1) + has(2)
    channel = F.when(has(3) == 1, aligned(rate, 2) + 4).otherwise(rate)
    at = F.when(has(4) == 1, aligned(channel, 2) + 2).otherwise(channel) + 1
    value = byte_at(data, at)
    return F.when((has(5) == 1) & (at <= rt_len), F.when(value > 127, value - 256).otherwise(value))


def frame_type(fc: Column) -> Column:
    return F.shiftright(fc, 2).bitwiseAND(3)


def frame_subtype(fc: Column) -> Column:
    return F.shiftright(fc, 4)


def source_mac(data: Column, rt_len: Column) -> Column:
    """Transmitter address (addr2) as 12 lowercase hex digits."""
    return F.lower(F.hex(F.substring(data, rt_len + ADDR2_OFFSET, F.lit(6))))


def sequence_number(data: Column, rt_len: Column) -> Column:
    """802.11 sequence number: the upper 12 bits of the header's last two bytes."""
    return F.shiftright(byte_at(data, rt_len + MGMT_HEADER_LEN - 1) + byte_at(data, rt_len + MGMT_HEADER_LEN) * 256, 4)


def first_element(data: Column, rt_len: Column,
                  known: tuple[Column, Column] | None = None) -> tuple[Column, Column, Column, Column]:
    """(has_header, element_id, declared_length, fits) of the first tagged element.

    ``known`` passes id and length already read from the bytes, if any.
    """
    start = rt_len + MGMT_HEADER_LEN + 1
    has_header = F.length(data) >= start + 1
    elem_id, elem_len = known if known is not None else (byte_at(data, start), byte_at(data, start + 1))
    fits = F.length(data) >= start + 1 + elem_len
    return has_header, elem_id, elem_len, fits


def element_value(data: Column, rt_len: Column, elem_len: Column) -> Column:
    start = rt_len + MGMT_HEADER_LEN + 3
    return F.substring(data, start, elem_len)


def ssid_reject_reason(data: Column, rt_len: Column, known: tuple[Column, Column] | None = None) -> Column:
    """Why the first element is not a usable SSID, or NULL when it is."""
    has_header, elem_id, elem_len, fits = first_element(data, rt_len, known)
    text = F.try_validate_utf8(element_value(data, rt_len, elem_len).cast("string"))
    return (F.when(~has_header, F.lit("no_element"))
             .when(elem_id != ELEMENT_SSID, F.lit("not_ssid"))
             .when(~fits, F.lit("cut"))
             .when(text.isNull(), F.lit("bad_utf8")))


def ssid_text(data: Column, rt_len: Column, charset: str = "utf-8",
              known: tuple[Column, Column] | None = None) -> Column:
    """SSID of the first element decoded strictly, NULL when undecodable.

    ``charset="ascii"`` additionally rejects any byte of 0x80 or above.
    """
    has_header, elem_id, elem_len, fits = first_element(data, rt_len, known)
    raw = element_value(data, rt_len, elem_len)
    text = F.try_validate_utf8(raw.cast("string"))
    ok = has_header & (elem_id == ELEMENT_SSID) & fits
    if charset.lower() in ("ascii", "us-ascii"):
        ok = ok & ~text.rlike("[^\\x00-\\x7F]")
    elif charset.lower() not in ("utf-8", "utf8"):
        raise ValueError(f"unsupported charset {charset!r}")
    return F.when(ok, text)
