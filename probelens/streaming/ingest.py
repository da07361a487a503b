"""Capture ingestion as batch and incremental (file stream) jobs.

A run decodes a set of capture files and writes three tables under one root:

* ``probes``: the valid probes, partitioned by event ``date``;
* ``rejected``: quarantined probe requests with file, record number and reason;
* ``files``: the header check of every file, usable or not.

A batch run writes its own ``run=<id>`` folder in each table.  The id comes from
the files' paths, so a rerun over the same files replaces its own output.  Files
that another run has stored are left out, so a growing folder can be ingested
again and again.  ``files`` is written last: a run without a folder there was
stopped, and its probes are neither read nor kept from other runs.  Streaming runs write micro-batch ``N`` to ``epoch=N`` folders with
overwrite, and the file source's log guarantees that no file is taken twice,
across restarts too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probelens.functions.text import utc_date
from probelens.operators.ingest import (PROBE_COLUMNS, extract_probes, label_wildcards,
                                        probe_frames_of, rejected_probes, split_invalid)
from probelens.operators.lookup import BROADCAST_MAX_ROWS, with_vendor
from probelens.session import checkpoint_root
from probelens.sources.captures import check_files
from probelens.sources.probes_table import other_runs, run_id


def _write_all(files: DataFrame, vendors: DataFrame, root: str, part: str) -> None:
    """Write the three tables' folder ``part``, decoding the files once for probes and rejects."""
    frames = probe_frames_of(files).persist()  # probe requests only, not the files
    try:
        valid, _ = split_invalid(extract_probes(frames))
        probes = with_vendor(label_wildcards(valid), vendors).select(*PROBE_COLUMNS)
        (probes.withColumn("date", utc_date(F.col("ts"))).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("date").parquet(f"{root}/probes/{part}"))
        rejected_probes(frames).write.mode("overwrite").parquet(f"{root}/rejected/{part}")
        check_files(files).write.mode("overwrite").parquet(f"{root}/files/{part}")
    finally:
        frames.unpersist()


def ingest_to_tables(files: DataFrame, vendors: DataFrame, root: str, run: str | None = None) -> None:
    """Batch ingestion of ``files`` into the tables under ``root``; ``run`` names the run's folders.

    A file is known by its path.
    """
    run = run or run_id(files, "path")
    known = other_runs(files.sparkSession, f"{root}/files", "path string, run string", run)
    if known is not None:
        checkpoint_root(files.sparkSession)
        # Only paths are compared; contents stay where they are unless very many files are known.
        known = known.join(files.select("path"), "path", "left_semi").select("path").distinct().checkpoint()
        small = known.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
        files = files.join(F.broadcast(known) if small else known, "path", "left_anti")
    _write_all(files.select("path", "content"), vendors, root, f"run={run}")


def start_ingest(files_stream: DataFrame, vendors: DataFrame, root: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Incremental ingestion of capture files as they land (binaryFile stream)."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        _write_all(batch.select("path", "content"), vendors, root, f"epoch={epoch}")

    writer = (files_stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
