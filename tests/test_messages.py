"""Wire-format parsing and serialisation on small rows built here, odd ones included."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import rows_of, tables
from probelens.operators.messages import parse_messages, to_messages, to_quoted_messages
from probelens.plans import capture_jobs as cj

MSG = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType())])
UTC = datetime.timezone.utc


def _parse(spark, values, quoted=False):
    df = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], MSG)
    return [tuple(r)[3:] for r in parse_messages(df, quoted).orderBy("offset").collect()]


def ts(s):
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=s)


def test_positional_parse_of_awkward_lines(spark):
    got = _parse(spark, [
        "1.0,home",
        "1.0,a,b,Apple,a00000000001",
        "oops,home,Apple,a00000000001",
        "1.0,broadcast,Apple,a00000000001",
        "1.0,,Apple,a00000000001",
        None,
        "",
        "1773446400.25,x,None,m",
        "1773446400.000250,x,y,z",
        "-1,x,y,z",
        "1.7734e9,x,y,z",
        "NaN,x,y,z",
        "12.1234567,x,y,z",
        "+3.,x,y,z",
        " 1.0,x,y,z",
        "5\n,x,y,z",
    ])
    assert got[0] == (ts(1_000_000), "home", None, None)
    assert got[1] == (ts(1_000_000), "a", "b", "Apple")
    assert got[2] == (None, "home", "Apple", "a00000000001")
    assert got[3][1] == "broadcast" and got[4][1] == ""
    assert got[5] == (None, None, None, None)
    assert got[6] == (None, None, None, None)
    assert got[7][0] == datetime.datetime(2026, 3, 14, 0, 0, 0, 250000)
    assert got[8][0] == datetime.datetime(2026, 3, 14, 0, 0, 0, 250)
    assert got[9][0] == ts(-1_000_000)
    assert [g[0] for g in got[10:13]] == [None, None, None]
    assert got[13][0] == ts(3_000_000)
    assert got[14][0] is None
    assert got[15][0] is None


def test_quoted_parse_of_awkward_lines(spark):
    got = _parse(spark, [
        '1.0,"a,b",Apple,m',
        '1.0,"say ""hi""",Apple,m',
        '1.0,"ab"cd,Apple,m',
        '1.0,"open,Apple,m',
        '1.0,,"",m',
        ',"x",,',
        '1.0,x',
        '1.0,"q"tail\nline,Apple,m',
    ], quoted=True)
    assert got[0][1:] == ("a,b", "Apple", "m")
    assert got[1][1] == 'say "hi"'
    assert got[2][1:] == ("abcd", "Apple", "m")
    assert got[3][1:] == ('"open', "Apple", "m")
    assert got[4][1:] == ("", "", "m")
    assert got[5] == (None, "x", "", "")
    assert got[6] == (ts(1_000_000), "x", None, None)
    assert got[7][1] == "qtail\nline"


def test_binary_values_decode_strictly(spark):
    from probelens.sources.topic import TOPIC_RECORD_SCHEMA, topic_messages
    rows = [(None, b"1.0,caf\xc3\xa9,Apple,m", "t", 0, 1, datetime.datetime(2026, 3, 14, tzinfo=UTC), 0),
            (None, b"1.0,\xff\xfe,Apple,m", "t", 0, 2, datetime.datetime(2026, 3, 14, tzinfo=UTC), 0),
            (None, None, "t", 0, 3, datetime.datetime(2026, 3, 14, tzinfo=UTC), 0)]
    texts = topic_messages(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).orderBy("offset").collect()
    assert [r["value"] for r in texts] == ["1.0,café,Apple,m", None, None]


def _odd_ssids():
    # Made-up network names for the test, chosen to break naive CSV handling.
    fixed = ["", " lead", "trail ", "a,b", '"quoted"', 'in"side', 'x,"y",z', "tab\there", "line\nbreak",
             "\x00\x00\x00", "emoji \U0001F600", "Café Brisa", "BROADCAST", "broadcast", ",", '"', '""', " , ",
             "\u00a0nbsp\u00a0", "\x1fsep", "ideo\u3000"]
    rnd = random.Random(7)
    alphabet = ['a', 'Z', ',', '"', ' ', '\t', 'é', '\n', '0', '\x00']
    fixed += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(300)]
    return fixed


def test_quoted_messages_round_trip(spark):
    ssids = _odd_ssids()
    schema = "file string, packet_no bigint, ts timestamp, ssid string, vendor string, mac string"
    base = datetime.datetime(2026, 3, 14, tzinfo=UTC)
    rows = [("f", i, base + datetime.timedelta(microseconds=i * 250), s, "Ven,dor" if i % 5 == 0 else "Apple",
             "a00000000001") for i, s in enumerate(ssids)]
    probes = spark.createDataFrame(rows, schema)
    msgs = (to_quoted_messages(probes, keep=("packet_no",))
            .select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                    F.col("packet_no").alias("offset"), "value"))
    back = parse_messages(msgs, quoted=True).orderBy("offset").collect()
    orig = probes.orderBy("packet_no").collect()
    assert len(back) == len(orig)
    for b, o in zip(back, orig):
        assert (b["ts"], b["ssid"], b["vendor"], b["mac"]) == (o["ts"], o["ssid"], o["vendor"], o["mac"])
    values = {r["packet_no"]: r["value"] for r in to_quoted_messages(probes, keep=("packet_no",)).collect()}
    for i, s in enumerate(ssids):
        if s != s.strip() or any(c in s for c in ',"\r\n'):
            assert f',"{s.replace(chr(34), chr(34) * 2)}",' in values[i], repr(s)


def test_unquoted_messages_round_trip_without_commas(spark):
    ssids = [s for s in _odd_ssids() if "," not in s]
    schema = "file string, packet_no bigint, ts timestamp, ssid string, vendor string, mac string"
    base = datetime.datetime(2026, 3, 14, 0, 0, 0, 1, tzinfo=UTC)
    rows = [("f", i, base + datetime.timedelta(seconds=i, microseconds=i), s, "Apple", "a00000000001")
            for i, s in enumerate(ssids)]
    probes = spark.createDataFrame(rows, schema)
    msgs = (to_messages(probes, keep=("packet_no",))
            .select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                    F.col("packet_no").alias("offset"), "value"))
    first = msgs.orderBy("offset").first()["value"]
    assert first.startswith("1773446400.000001,")
    back = parse_messages(msgs).orderBy("offset").collect()
    orig = probes.orderBy("packet_no").collect()
    for b, o in zip(back, orig):
        assert (b["ts"], b["ssid"], b["vendor"], b["mac"]) == (o["ts"], o["ssid"], o["vendor"], o["mac"])


def test_probes_to_quoted_messages_law_on_captures(spark):
    d = tables("odd")
    msgs = cj.probes_to_quoted_messages(spark, d)
    probes = cj.ingest_captures(spark, d)
    parsed = parse_messages(msgs.select(F.col("file").alias("topic"), F.lit(0).alias("partition"),
                                        F.col("packet_no").alias("offset"), "value"), quoted=True)
    back = parsed.select(F.col("topic").alias("file"), F.col("offset").alias("packet_no"), "ts", "ssid",
                         "vendor", "mac")
    assert rows_of(back) == rows_of(probes)


def test_utc_hour_and_date_ignore_the_session_time_zone(spark):
    from probelens.functions.text import utc_date, utc_hour
    df = spark.createDataFrame([(datetime.datetime(2026, 3, 14, 23, 59, 59, tzinfo=UTC),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(F.unix_micros(utc_hour(F.col("ts"))).alias("h"), utc_date(F.col("ts")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["h"] == int(datetime.datetime(2026, 3, 14, 23, tzinfo=UTC).timestamp()) * 1_000_000
    assert row["d"] == datetime.date(2026, 3, 14)


def test_a_very_long_quoted_field(spark):
    name = "x" * 1_000_000
    [row] = _parse(spark, [f'1.0,"{name}",Apple,m1'], quoted=True)
    assert row[1] == name


def test_times_before_1970_keep_their_sign(spark):
    from probelens.functions.text import ts_to_epoch_text
    df = spark.range(1).select(ts_to_epoch_text(F.timestamp_micros(F.lit(-1_500_000))).alias("t"))
    assert df.first()["t"] == "-1.500000"
