"""The command line runs a batch job into a table."""

from __future__ import annotations

import os

from conftest import tables
from probelens.__main__ import batch_jobs, main, running_jobs


def test_cli_lists_every_job():
    assert {"ingest_captures", "parse_messages", "shared_network_pairs", "top_ssids"} <= set(batch_jobs())
    assert {"running_devices_per_vendor", "running_common_ssids"} <= set(running_jobs())


def test_cli_runs_a_job_with_parameters(spark, scratch):
    d = tables("sf0.001")
    out = os.path.join(scratch, "top")
    assert main(["run", "top_ssids", d, out, "--param", "k=2", "--param", "skip=0"]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2]
