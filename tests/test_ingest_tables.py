"""Batch ingestion into probes / rejected / files tables, and its rerun."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of, same_rows, tables
from probelens.plans import capture_jobs as cj
from probelens.plans.tables import capture_probes
from probelens.streaming.ingest import ingest_to_tables


def test_ingest_writes_partitioned_tables_and_rerun_replaces(spark, scratch):
    d = tables("odd")
    files = spark.read.parquet(f"{d}/capture_files.parquet")
    vendors = spark.read.parquet(f"{d}/mac_vendors.parquet")
    root = os.path.join(scratch, "tables")
    for _ in range(2):
        ingest_to_tables(files, vendors, root)
    probes = spark.read.parquet(f"{root}/probes")
    assert "date" in probes.columns
    assert probes.where(F.col("date") != F.to_date("ts")).count() == 0
    expected = rows_of(capture_probes(spark, d))
    same_rows(rows_of(probes.drop("date").select("file", "packet_no", "ts", "ssid", "vendor", "mac")), expected)
    same_rows(rows_of(spark.read.parquet(f"{root}/rejected").drop("run")), rows_of(cj.rejected_probes(spark, d)))
    report = spark.read.parquet(f"{root}/files")
    assert report.count() == files.count()
    assert {r["path"] for r in report.where(~F.col("usable")).collect()} == {
        r["path"] for r in cj.capture_file_check(spark, d).where(~F.col("usable")).collect()}
