"""Streaming jobs run to completion over the stored topic and capture tables.

Each function streams a table from the earliest record with an available-now
trigger, writes its results exactly once under a new folder beneath the
session's checkpoint root, and returns the final result.  Rerunning with the
same ``out``/``checkpoint`` resumes from the checkpoint instead of recounting.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from probelens.operators.ingest import PROBE_COLUMNS, PROBE_SCHEMA
from probelens.operators.messages import parse_records
from probelens.operators.visits import VISIT_GAP
from probelens.plans import tables as t
from probelens.plans.topic_jobs import DEFAULT_MAC, DEFAULT_MAC_B, DEFAULT_SSID
from probelens.session import scratch_path
from probelens.sources.captures import CAPTURE_FILE_SCHEMA
from probelens.sources.topic import read_topic_dump
from probelens.streaming import jobs as sj
from probelens.streaming.ingest import start_ingest
from probelens.streaming.runner import list_epochs, read_result, run_to_end

Sender = Callable[[Iterable[str]], None]


def table_stream_path(tables_dir: str, name: str) -> str:
    """A file-stream path for one stored table (a glob, since a file source needs one)."""
    return t.table_path(tables_dir, name)[:-1] + "[t]"


def run_topic_job(spark: SparkSession, tables_dir: str, job: sj.StreamJob, out: str | None = None,
                  checkpoint: str | None = None, url: str | None = None,
                  send: Sender | None = None, console: bool | None = None) -> DataFrame:
    """Stream the stored topic through ``job`` to the end and return its final result."""
    run = scratch_path(spark, "stream")
    out = out or f"{run}/result"
    checkpoint = checkpoint or f"{run}/checkpoint"
    records = read_topic_dump(spark, table_stream_path(tables_dir, t.PROBE_MESSAGES), stream=True)
    # State partitions sized to the cluster rather than to the session's
    # shuffle default, which would give hundreds of tiny state stores.
    query = sj.start_job(job, parse_records(records), out, checkpoint, url=url, send=send,
                         console=console, state_partitions=spark.sparkContext.defaultParallelism)
    run_to_end(query)
    return read_result(spark, out, job.schema, job.mode, job.key)


def stream_total_probes(spark, tables_dir, **kw):
    """Running estimate of distinct probe timestamps, posted as TotalProbes."""
    return run_topic_job(spark, tables_dir, sj.running_total_probes(), **kw)


def stream_directed_probes(spark, tables_dir, **kw):
    """Running estimate of distinct directed-probe timestamps, printed."""
    return run_topic_job(spark, tables_dir, sj.running_directed_probes(), **kw)


def stream_wildcard_probes(spark, tables_dir, **kw):
    """Running estimate of distinct wildcard-probe timestamps, posted as count."""
    return run_topic_job(spark, tables_dir, sj.running_wildcard_probes(), **kw)


def stream_distinct_devices(spark, tables_dir, **kw):
    """Running estimate of distinct devices, posted as TotalDeMacs."""
    return run_topic_job(spark, tables_dir, sj.running_distinct_devices(), **kw)


def stream_distinct_ssids(spark, tables_dir, **kw):
    """Running estimate of distinct networks, posted as TotalDeSsid."""
    return run_topic_job(spark, tables_dir, sj.running_distinct_ssids(), **kw)


def stream_distinct_vendors(spark, tables_dir, **kw):
    """Running estimate of distinct vendor labels, printed."""
    return run_topic_job(spark, tables_dir, sj.running_distinct_vendors(), **kw)


def stream_devices_per_vendor(spark, tables_dir, **kw):
    """Running exact devices per vendor, posted as {vendor: devices}."""
    return run_topic_job(spark, tables_dir, sj.running_devices_per_vendor(), **kw)


def stream_directed_per_vendor(spark, tables_dir, **kw):
    """Running directed probe rows per vendor, posted as {vendor: probes}."""
    return run_topic_job(spark, tables_dir, sj.running_directed_per_vendor(), **kw)


def stream_vendor_ranking(spark, tables_dir, **kw):
    """Running vendor ranking by devices, printed whole each micro-batch."""
    return run_topic_job(spark, tables_dir, sj.running_vendor_ranking(), **kw)


def stream_devices_for_ssid(spark, tables_dir, ssid: str = DEFAULT_SSID, **kw):
    """Running list of devices that asked for one network, printed."""
    return run_topic_job(spark, tables_dir, sj.running_devices_for_ssid(ssid), **kw)


def stream_common_ssids(spark, tables_dir, mac_a: str = DEFAULT_MAC, mac_b: str = DEFAULT_MAC_B, **kw):
    """Each network both devices asked for, appended once."""
    return run_topic_job(spark, tables_dir, sj.running_common_ssids(mac_a, mac_b), **kw)


def stream_probes_per_hour(spark, tables_dir, **kw):
    """Hourly event-time windows updated as probes arrive."""
    return run_topic_job(spark, tables_dir, sj.running_probes_per_hour(), **kw)


def stream_device_visits(spark, tables_dir, gap: datetime.timedelta = VISIT_GAP, **kw):
    """Every device's visits, whole after each micro-batch."""
    return run_topic_job(spark, tables_dir, sj.running_device_visits(gap), **kw)


def stream_occupancy(spark, tables_dir, gap: datetime.timedelta = VISIT_GAP, **kw):
    """Devices present, arriving and leaving in each quarter of an hour, whole after each micro-batch."""
    return run_topic_job(spark, tables_dir, sj.running_occupancy(gap), **kw)


def stream_finished_visits(spark, tables_dir, gap: datetime.timedelta = VISIT_GAP, watermark: str = "2 days", **kw):
    """Each visit once, when it is too old for late probes to change it."""
    return run_topic_job(spark, tables_dir, sj.finished_visits(gap, watermark), **kw)


def stream_parsed_probes(spark, tables_dir, **kw):
    """Every parsed record appended as it arrives."""
    return run_topic_job(spark, tables_dir, sj.passthrough_probes(), **kw)


# Landed files that one micro-batch of ingestion takes.
FILES_PER_BATCH = 8


def stream_ingest_captures(spark: SparkSession, tables_dir: str, root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Ingest the stored capture files as a file stream; return the appended probes."""
    run = scratch_path(spark, "ingest")
    root = root or f"{run}/tables"
    checkpoint = checkpoint or f"{run}/checkpoint"
    files = (spark.readStream.schema(CAPTURE_FILE_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH)
             .parquet(table_stream_path(tables_dir, t.CAPTURE_FILES)))
    run_to_end(start_ingest(files, t.vendors(spark, tables_dir), root, checkpoint))
    return read_ingested(spark, root)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """All probes appended by incremental ingestion under ``root``."""
    epochs = list_epochs(spark, f"{root}/probes")
    if not epochs:
        return spark.createDataFrame([], PROBE_SCHEMA)
    paths = [f"{root}/probes/epoch={e}" for e in epochs]
    return (spark.read.option("basePath", f"{root}/probes").schema(PROBE_SCHEMA).parquet(*paths)
            .select(*PROBE_COLUMNS))
