"""The probe wire format: ``time,ssid,vendor,mac`` text messages.

Parsing is positional and forgiving: a short line gives NULL fields, extra
fields are ignored, an unparsable time gives a NULL ts.  Serialisation writes
times with exactly six decimals so that parsing gives back the microseconds.
Both directions are plain projections and work on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.functions.text import (csv_fields, csv_quote, epoch_text_to_ts,
                                      ts_to_epoch_text)
from probelens.sources.topic import topic_messages

PARSED_COLUMNS = ["topic", "partition", "offset", "ts", "ssid", "vendor", "mac"]


def _fields_to_probe(fields: Column) -> list[Column]:
    return [
        epoch_text_to_ts(F.get(fields, 0)).alias("ts"),
        F.get(fields, 1).alias("ssid"),
        F.get(fields, 2).alias("vendor"),
        F.get(fields, 3).alias("mac"),
    ]


def parse_messages(messages: DataFrame, quoted: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Text messages -> ``topic, partition, offset, ts, ssid, vendor, mac``.

    ``messages`` has a text ``value`` plus the record position, as produced by
    :func:`probelens.sources.topic.topic_messages`.  With ``quoted`` the value
    is read as one CSV line, so SSIDs holding commas or quotes survive.
    """
    value = F.col("value")
    # Only the first four fields are read: splitting into at most five parts
    # leaves any further fields (and long junk values) in one piece.
    fields = csv_fields(value) if quoted else F.split(value, ",", 5)
    return messages.select("topic", "partition", "offset", *_fields_to_probe(fields), *keep)


def parse_records(records: DataFrame, quoted: bool = False) -> DataFrame:
    """Raw topic records (binary value) -> parsed probes."""
    return parse_messages(topic_messages(records), quoted)


def to_messages(probes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Probes -> unquoted ``time,ssid,vendor,mac`` text in column ``value``.

    NULL fields are written empty (``concat_ws`` would drop them and shift the
    fields).  An SSID with a comma yields extra fields, as the format allows.
    """
    parts = [ts_to_epoch_text(F.col("ts")), F.col("ssid"), F.col("vendor"), F.col("mac")]
    value = F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts])
    return probes.select(*keep, value.alias("value"))


def to_quoted_messages(probes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Probes -> one CSV line per probe that round-trips any field text."""
    parts = [ts_to_epoch_text(F.col("ts")), F.col("ssid"), F.col("vendor"), F.col("mac")]
    value = F.concat_ws(",", *[F.coalesce(csv_quote(p), F.lit("")) for p in parts])
    return probes.select(*keep, value.alias("value"))


def to_topic_records(messages: DataFrame) -> DataFrame:
    """Text messages -> keyless Kafka records (``value`` as UTF-8 bytes)."""
    return messages.select(F.col("value").cast("binary").alias("value"),
                           *[c for c in ("partition",) if c in messages.columns])
