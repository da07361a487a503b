"""Outputs at the edge: dashboard payloads, HTTP telemetry, console and Kafka.

Payloads are single-key JSON objects built on the JVM side (``to_json`` over
``create_map``).  HTTP delivery runs in ``foreachPartition``: one connection per
partition, a timeout, bounded retries and a status check.  It is at-least-once;
payloads are running totals, so a repeated post never double-counts.  The URL
carries an access token and is never logged.
"""

from __future__ import annotations

import http.client
import sys
import time
import urllib.parse
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Senders run in Python tasks; ship their code with the tasks so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fixed dashboard metric names, as the dashboard expects them, and the column
# of the dashboard_metrics row that carries each value.
METRIC_KEYS = (("TotalProbes", "probes"), ("count", "wildcard"),
               ("TotalDeMacs", "devices"), ("TotalDeSsid", "ssids"))
NULL_KEY = "null"


def single_key_payload(key, value) -> F.Column:
    """``{key: value}`` as JSON text; a NULL key becomes the text ``null``."""
    return F.to_json(F.create_map(F.coalesce(key, F.lit(NULL_KEY)), value))


def fixed_payload(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """One ``{key: value}`` payload per row, with a fixed key."""
    return df.select(single_key_payload(F.lit(key), F.col(value_col)).alias("payload"))


def keyed_payload(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """One ``{row key: value}`` payload per row, the key taken from the data."""
    return df.select(single_key_payload(F.col(key_col), F.col(value_col)).alias("payload"))


def metric_payloads(metrics: DataFrame) -> DataFrame:
    """Rows ``metric, value, payload`` for the four fixed dashboard metrics."""
    pairs = ", ".join(f"'{name}', CAST({col} AS BIGINT)" for name, col in METRIC_KEYS)
    rows = metrics.select(F.expr(f"stack({len(METRIC_KEYS)}, {pairs})").alias("metric", "value"))
    return rows.select("metric", "value",
                       single_key_payload(F.col("metric"), F.col("value")).alias("payload"))


def vendor_payloads(per_vendor: DataFrame, value_col: str = "devices") -> DataFrame:
    """Rows ``vendor, <value_col>, payload`` with payload ``{vendor: value}``."""
    return per_vendor.select("vendor", value_col,
                             single_key_payload(F.col("vendor"), F.col(value_col)).alias("payload"))


class HttpPoster:
    """Posts JSON payloads over one HTTP(S) connection (per partition)."""

    def __init__(self, url: str, timeout: float = 10.0, retries: int = 3, backoff: float = 0.5):
        self.url = url
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, payloads: Iterable[str]) -> None:
        parts = urllib.parse.urlsplit(self.url)
        conn_cls = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
        target = parts.path + (f"?{parts.query}" if parts.query else "")
        conn = None
        try:
            for body in payloads:
                for attempt in range(self.retries + 1):
                    try:
                        if conn is None:
                            conn = conn_cls(parts.netloc, timeout=self.timeout)
                        conn.request("POST", target, body=body.encode("utf-8"),
                                     headers={"Content-Type": "application/json"})
                        resp = conn.getresponse()
                        resp.read()
                        if resp.status < 300:
                            break
                        if resp.status < 500 and resp.status != 429:
                            raise RuntimeError(f"telemetry endpoint refused a payload: HTTP {resp.status}")
                    except (OSError, http.client.HTTPException):
                        if conn is not None:
                            conn.close()
                        conn = None
                    if attempt == self.retries:
                        raise RuntimeError("telemetry endpoint unreachable after retries")
                    time.sleep(self.backoff * (2 ** attempt))
        finally:
            if conn is not None:
                conn.close()


def post_payloads(payloads: DataFrame, url: str | None = None,
                  send: Callable[[Iterable[str]], None] | None = None) -> None:
    """Deliver every ``payload`` row, one sender per partition.

    ``send`` receives the payload texts of one partition; by default they are
    POSTed to ``url`` with :class:`HttpPoster`.
    """
    if send is None:
        if not url:
            raise ValueError("either url or send is required")
        send = HttpPoster(url)
    sender = send

    def deliver(rows):
        sender(row["payload"] for row in rows)

    payloads.select("payload").foreachPartition(deliver)


def print_result(df: DataFrame, title: str | None = None) -> None:
    """Print every row of a result, tab-separated and untruncated.

    Rows reach the driver one partition at a time, so a long result needs no
    more memory than its largest partition.
    """
    if title:
        print(title)
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("NULL" if v is None else str(v) for v in row))


def write_console(df: DataFrame, mode: str = "complete", checkpoint: str | None = None,
                  available_now: bool = False):
    """Print every micro-batch of a streaming frame in full."""
    w = df.writeStream.outputMode(mode).foreachBatch(
        lambda rows, epoch: print_result(rows, title=f"Batch: {epoch}"))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def topic_records(messages: DataFrame) -> DataFrame:
    """Messages as Kafka records: UTF-8 ``value``, no key, and the ``partition`` if there is one."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "partition" in messages.columns:
        cols.append(F.col("partition").cast("int").alias("partition"))
    return messages.select(*cols)


def write_options(servers: str, topic: str, checkpoint: str | None = None) -> dict[str, str]:
    """The Kafka sink's options; ``checkpoint`` is for streams."""
    own = {"kafka.bootstrap.servers": servers, "topic": topic}
    return own | ({"checkpointLocation": checkpoint} if checkpoint else {})


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish each ``value`` as one keyless UTF-8 Kafka record.

    Batch frames are written at once; streaming frames start a query.  Needs
    the spark-sql-kafka connector.  A ``partition`` column, when present,
    chooses the topic partition of each record.
    """
    records = topic_records(messages)
    if records.isStreaming:
        return records.writeStream.format("kafka").options(**write_options(servers, topic, checkpoint)).start()
    records.write.format("kafka").options(**write_options(servers, topic)).save()
    return None


def publish_in_order(numbered: DataFrame, servers: str, topic: str, topic_partitions: int) -> None:
    """Publish ``seq``-numbered messages so each topic partition receives them in seq order.

    Kafka orders records only within a partition.  Row ``seq`` goes to partition
    ``seq % topic_partitions``, each written in seq order by one task, so a
    consumer of all partitions sees one stretch of time at a time.
    """
    write_topic(ordered_runs(numbered, topic_partitions), servers, topic)


def ordered_runs(numbered: DataFrame, topic_partitions: int) -> DataFrame:
    """``value, partition``: rows dealt out by seq, each topic partition in seq order."""
    dealt = numbered.withColumn("partition", (F.col("seq") % topic_partitions).cast("int"))
    return (dealt.repartition(topic_partitions, "partition").sortWithinPartitions("partition", "seq")
            .select("value", "partition"))
