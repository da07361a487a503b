"""Streaming jobs over several micro-batches and restarts equal the batch jobs."""

from __future__ import annotations

import datetime
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import rows_of, same_rows, tables
from probelens.operators import metrics as m
from probelens.operators import networks as n
from probelens.operators.messages import parse_records
from probelens.plans import capture_jobs as cj
from probelens.plans import stream_jobs as sjp
from probelens.plans import topic_jobs as tj
from conftest import FolderOutbox
from probelens.sources.captures import read_capture_files
from probelens.sources.topic import read_topic_dump
from probelens.streaming import jobs as sj
from probelens.streaming.ingest import start_ingest
from probelens.streaming.runner import read_result, run_to_end

MAC_A, MAC_B = tj.DEFAULT_MAC, tj.DEFAULT_MAC_B


def split_topic(tables_dir: str, folder: str, parts: int) -> list[str]:
    """Write the topic table as ``parts`` files, in offset order, for a file stream."""
    t = pq.read_table(f"{tables_dir}/probe_messages.parquet").sort_by([("timestamp", "ascending")])
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


def run_in_two_starts(spark, job, tables_dir, scratch, send=None):
    """Three files; two land first, the third after a stop; one file per batch."""
    src, out, ck, staged = (os.path.join(scratch, x) for x in ("src", "out", "ck", "staged"))
    os.makedirs(src)
    os.makedirs(staged)
    files = split_topic(tables_dir, staged, 3)
    for f in files[:2]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    for round_ in range(2):
        stream = parse_records(read_topic_dump(spark, src, stream=True, max_files_per_trigger=1))
        run_to_end(sj.start_job(job, stream, out, ck, send=send))
        if round_ == 0:
            os.rename(files[2], os.path.join(src, os.path.basename(files[2])))
    epochs = sorted(glob.glob(os.path.join(out, "epoch=*")))
    assert len(epochs) >= 3
    return read_result(spark, out, job.schema, job.mode, job.key)


@pytest.fixture(scope="module")
def parsed(spark):
    return tj.parse_messages_job(spark, tables("sf0.01")).cache()


EXACT = [
    ("devices_per_vendor", sj.running_devices_per_vendor, lambda p: m.devices_per_vendor(p)),
    ("directed_per_vendor", sj.running_directed_per_vendor, lambda p: m.directed_per_vendor(p)),
    ("vendor_ranking", sj.running_vendor_ranking, lambda p: m.vendor_ranking(p)),
    ("devices_for_ssid", lambda: sj.running_devices_for_ssid(tj.DEFAULT_SSID),
     lambda p: n.devices_for_ssid(p, tj.DEFAULT_SSID)),
    ("common_ssids", lambda: sj.running_common_ssids(MAC_A, MAC_B), lambda p: n.common_ssids(p, MAC_A, MAC_B)),
    ("common_ssids_same_device", lambda: sj.running_common_ssids(MAC_A, MAC_A),
     lambda p: n.ssids_for_device(p, MAC_A)),
    ("parsed_probes", sj.passthrough_probes, lambda p: p),
]


@pytest.mark.parametrize("name,job,batch", EXACT, ids=[e[0] for e in EXACT])
def test_exact_stream_equals_batch(spark, parsed, scratch, name, job, batch):
    got = run_in_two_starts(spark, job(), tables("sf0.01"), scratch)
    same_rows(rows_of(got), rows_of(batch(parsed)))


APPROX = [
    (sj.running_total_probes, m.total_probes),
    (sj.running_directed_probes, m.directed_probes),
    (sj.running_wildcard_probes, m.wildcard_probes),
    (sj.running_distinct_devices, m.distinct_devices),
    (sj.running_distinct_ssids, m.distinct_ssids),
    (sj.running_distinct_vendors, m.distinct_vendors),
]


@pytest.mark.parametrize("job,exact", APPROX, ids=[a[0].__name__ for a in APPROX])
def test_sketch_streams_within_bounds(spark, parsed, scratch, job, exact):
    got = run_in_two_starts(spark, job(), tables("sf0.01"), scratch).collect()
    truth = exact(parsed).first()[0]
    assert len(got) == 1
    assert abs(got[0][0] - truth) <= 0.15 * truth


def test_telemetry_payloads_follow_the_running_result(spark, parsed, scratch):
    outbox = os.path.join(scratch, "outbox")
    got = run_in_two_starts(spark, sj.running_devices_per_vendor(), tables("sf0.01"), scratch,
                            send=FolderOutbox(outbox))
    posted = [json.loads(line) for f in glob.glob(os.path.join(outbox, "*.txt"))
              for line in open(f, encoding="utf-8").read().splitlines()]
    final = [{("null" if r["vendor"] is None else r["vendor"]): r["devices"]} for r in got.collect()]
    # Every micro-batch posts the whole running result, so the final rows are
    # among the posts and earlier batches posted more.
    assert all(p in posted for p in final)
    assert len(posted) > len(final)


def test_stream_common_ssids_emits_each_once(spark, scratch):
    got = run_in_two_starts(spark, sj.running_common_ssids(MAC_A, MAC_B), tables("odd"), scratch)
    values = [r[0] for r in got.collect()]
    assert len(values) == len(set(values)) > 0


def test_stream_plans_run_whole_tables(spark):
    d = tables("sf0.01")
    same_rows(rows_of(sjp.stream_devices_per_vendor(spark, d)), rows_of(tj.devices_per_vendor(spark, d)))
    same_rows(rows_of(sjp.stream_vendor_ranking(spark, d)), rows_of(tj.vendor_ranking(spark, d)))


def test_incremental_capture_ingestion_with_restart(spark, scratch):
    d = tables("odd")
    src, root, ck = (os.path.join(scratch, x) for x in ("landing", "tables", "ck"))
    os.makedirs(src)
    rows = pq.read_table(f"{d}/capture_files.parquet", columns=["path", "content"]).to_pylist()
    names = []
    for i, r in enumerate(rows):
        name = f"{i:02d}-{os.path.basename(r['path'])}"
        names.append(name)
        if i < len(rows) // 2:
            with open(os.path.join(src, name), "wb") as fh:
                fh.write(r["content"] or b"")
    vendors = spark.read.parquet(f"{d}/mac_vendors.parquet")
    for round_ in range(2):
        files = read_capture_files(spark, src, stream=True, max_files_per_trigger=2)
        run_to_end(start_ingest(files, vendors, root, ck))
        if round_ == 0:
            for i, r in enumerate(rows):
                if i >= len(rows) // 2:
                    with open(os.path.join(src, names[i]), "wb") as fh:
                        fh.write(r["content"] or b"")
    got = sjp.read_ingested(spark, root).withColumn(
        "file", F.regexp_replace(F.element_at(F.split("file", "/"), -1), "^[0-9]+-", ""))
    expected = cj.ingest_captures(spark, d).withColumn("file", F.element_at(F.split("file", "/"), -1))
    same_rows(rows_of(got), rows_of(expected))
    report = spark.read.parquet(f"{root}/files")
    # Spark's file scan skips zero-length files, so an empty capture is not reported.
    assert report.count() == sum(1 for r in rows if r["content"])
    assert report.where("usable").count() < len(rows)


def test_stream_ingest_plan_equals_batch(spark):
    d = tables("sf0.01")
    same_rows(rows_of(sjp.stream_ingest_captures(spark, d)), rows_of(cj.ingest_captures(spark, d)))


def test_hourly_windows_count_every_late_probe(spark, parsed, scratch):
    from probelens.operators.quality import probes_per_hour
    got = {r["hour"]: r for r in run_in_two_starts(spark, sj.running_probes_per_hour(), tables("sf0.01"),
                                                   scratch).collect()}
    exact = {r["hour"]: r for r in probes_per_hour(parsed).collect()}
    assert {h: r["rows"] for h, r in got.items()} == {h: r["rows"] for h, r in exact.items()}
    for hour, row in exact.items():
        for col in ("probes", "devices", "ssids"):
            assert abs(got[hour][col] - row[col]) <= max(1, 0.15 * row[col])


def test_an_unfinished_result_does_not_hide_the_last_one(spark, scratch):
    from probelens.streaming.runner import read_result
    spark.range(5).write.parquet(f"{scratch}/epoch=0")
    os.makedirs(f"{scratch}/epoch=1")
    assert read_result(spark, scratch, spark.range(1).schema, "complete").count() == 5
