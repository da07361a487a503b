"""Payload building, HTTP delivery logic and ordered publishing runs."""

from __future__ import annotations

import http.client
import json

import pytest
from pyspark.sql import functions as F

from probelens import sinks


def test_payloads_escape_and_null_keys(spark):
    df = spark.createDataFrame([("Apple", 3), (None, 1), ('Qu"ote é', 2)], "vendor string, devices long")
    got = {r["payload"] for r in sinks.vendor_payloads(df).collect()}
    assert {json.dumps(json.loads(p), sort_keys=True) for p in got} == {
        json.dumps({"Apple": 3}), json.dumps({"null": 1}), json.dumps({'Qu"ote é': 2})}
    metrics = spark.createDataFrame([(9, 6, 4, 5, 5, 4)], "probes long, directed long, wildcard long, "
                                                         "devices long, ssids long, vendors long")
    rows = {r["metric"]: (r["value"], json.loads(r["payload"])) for r in sinks.metric_payloads(metrics).collect()}
    assert rows == {"TotalProbes": (9, {"TotalProbes": 9}), "count": (4, {"count": 4}),
                    "TotalDeMacs": (5, {"TotalDeMacs": 5}), "TotalDeSsid": (5, {"TotalDeSsid": 5})}


class FakeConnection:
    """Stands in for an HTTP connection; no socket is opened."""

    statuses: list[int] = []
    sent: list[tuple[str, bytes]] = []
    opened = 0

    def __init__(self, netloc, timeout=None):
        FakeConnection.opened += 1

    def request(self, method, target, body=None, headers=None):
        FakeConnection.sent.append((target, body))

    def getresponse(self):
        status = FakeConnection.statuses.pop(0)

        class Response:
            def read(self):
                return b""
        r = Response()
        r.status = status
        return r

    def close(self):
        pass


@pytest.fixture()
def fake_http(monkeypatch):
    FakeConnection.statuses, FakeConnection.sent, FakeConnection.opened = [], [], 0
    monkeypatch.setattr(http.client, "HTTPConnection", FakeConnection)
    return FakeConnection


def test_poster_retries_server_errors_on_one_connection(fake_http):
    fake_http.statuses = [200, 503, 200, 200]
    # The token in this URL is made up for the test.
    poster = sinks.HttpPoster("http://dashboard.invalid:8080/api/v1/TOKEN/telemetry", backoff=0)
    poster(['{"a":1}', '{"b":2}', '{"c":3}'])
    assert [b for _, b in fake_http.sent] == [b'{"a":1}', b'{"b":2}', b'{"b":2}', b'{"c":3}']
    assert fake_http.sent[0][0] == "/api/v1/TOKEN/telemetry"
    assert fake_http.opened == 1


def test_poster_stops_on_refusal_and_after_retries(fake_http):
    fake_http.statuses = [404]
    with pytest.raises(RuntimeError, match="refused"):
        sinks.HttpPoster("http://dashboard.invalid/t", backoff=0)(['{"a":1}'])
    fake_http.statuses = [500, 500, 500]
    with pytest.raises(RuntimeError, match="unreachable"):
        sinks.HttpPoster("http://dashboard.invalid/t", retries=2, backoff=0)(['{"a":1}'])


def test_ordered_runs_deal_out_rows_in_order(spark):
    numbered = spark.range(1, 5001).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("value"))
    rows = [(r["partition"], int(r["value"])) for r in sinks.ordered_runs(numbered.repartition(7), 4).collect()]
    by_part = {}
    for part, seq in rows:
        by_part.setdefault(part, []).append(seq)
    assert sorted(s for seqs in by_part.values() for s in seqs) == list(range(1, 5001))
    assert all(v == sorted(v) for v in by_part.values())
    assert all(seq % 4 == part for part, seqs in by_part.items() for seq in seqs)


def test_console_sink_prints_a_running_result(spark, scratch, capfd):
    import os
    import pyarrow as pa
    import pyarrow.parquet as pq
    from probelens.operators.messages import parse_records
    from probelens.operators.metrics import devices_per_vendor
    from probelens.sources.topic import read_topic_dump
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    # Three made-up records: two devices of one vendor, one of another.
    rows = {"key": [None] * 3, "value": [b"1.0,a,Apple,m1", b"2.0,b,Apple,m2", b"3.0,c,HTC,m3"],
            "topic": ["t"] * 3, "partition": [0] * 3, "offset": [1, 2, 3],
            "timestamp": pa.array([0, 0, 0], pa.timestamp("us", tz="UTC")), "timestamp_type": [0] * 3}
    pq.write_table(pa.table(rows).cast(pa.schema([
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32())])),
        os.path.join(src, "part-0.parquet"))
    stream = devices_per_vendor(parse_records(read_topic_dump(spark, src, stream=True)))
    q = sinks.write_console(stream, checkpoint=os.path.join(scratch, "ck"), available_now=True)
    q.awaitTermination()
    assert q.exception() is None
    assert {"Apple\t2", "HTC\t1"} <= set(capfd.readouterr().out.splitlines())


def test_a_printed_result_is_whole(spark, capfd):
    sinks.print_result(spark.range(500).repartition(7))
    assert sorted(map(int, capfd.readouterr().out.split()[1:])) == list(range(500))


def test_topic_subscription_modes_are_checked(spark):
    from probelens.sources.topic import SUBSCRIBE_MODES, read_topic
    assert SUBSCRIBE_MODES == ("subscribe", "subscribePattern", "assign")
    with pytest.raises(ValueError, match="mode must be one of"):
        read_topic(spark, "broker.invalid:9092", "topics", "wifi.probes")


def test_topic_records_have_no_key_and_keep_their_partition(spark):
    messages = spark.createDataFrame([("é,1", 3, "x")], "value string, partition long, other string")
    records = sinks.topic_records(messages)
    assert records.schema.simpleString() == "struct<value:binary,partition:int>"
    assert [(bytes(r["value"]), r["partition"]) for r in records.collect()] == [("é,1".encode(), 3)]
    assert sinks.topic_records(messages.select("value")).columns == ["value"]


def test_topic_options():
    from probelens.sources.topic import read_options
    assert sinks.write_options("a:1,b:2", "probes") == {"kafka.bootstrap.servers": "a:1,b:2", "topic": "probes"}
    assert sinks.write_options("a:1", "probes", "/ck")["checkpointLocation"] == "/ck"
    assert read_options("a:1", "subscribePattern", "wifi.*", max_offsets_per_trigger=500) == {
        "kafka.bootstrap.servers": "a:1", "subscribePattern": "wifi.*", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500"}
    batch = read_options("a:1", "assign", '{"p":[0]}', stream=False, options={"endingOffsets": "{}", "failOnDataLoss": "false"})
    assert batch["endingOffsets"] == "{}" and batch["failOnDataLoss"] == "false" and "maxOffsetsPerTrigger" not in batch
    with pytest.raises(ValueError, match="mode must be"):
        read_options("a:1", "follow", "p")
