"""Shared fixtures: one local Spark session, the sample tables, a DuckDB oracle."""

from __future__ import annotations

import datetime
import decimal
import json
import os
import sys
import tempfile
import time

import pytest
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


def tables(scale: str) -> str:
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no sample tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    from probelens.session import build_session
    spark = build_session("local[8]", extra={"spark.sql.shuffle.partitions": "8"})
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="probelens-test-"))
    yield spark


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="probelens-run-")


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("probe_messages", "mac_vendors", "capture_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, tuple) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, str) and v.startswith("{"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_sort_key)


def same_rows(got: list[tuple], expected: list[tuple]) -> None:
    got = sorted((tuple(norm(v) for v in r) for r in got), key=_sort_key)
    expected = sorted((tuple(norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(expected)
    assert got == expected


class FolderOutbox:
    """A sender that stores each partition's payloads as one text file in a folder.

    Useful where no endpoint is reachable (dry runs, audits): every partition
    opens one file, like one HTTP session, and writes one payload per line.
    """

    def __init__(self, folder: str):
        if "://" in folder and not folder.startswith("file:"):
            raise ValueError("FolderOutbox writes to a local folder only")
        self.folder = folder

    def __call__(self, payloads: list[str]) -> None:
        import os
        import uuid
        local = self.folder.replace("file:", "", 1)
        os.makedirs(local, exist_ok=True)
        body = [p for p in payloads]
        if not body:
            return
        with open(os.path.join(local, f"part-{uuid.uuid4().hex}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")
