"""Command line: run a batch job into a table, or a running query against Kafka.

    python -m probelens list
    python -m probelens run JOB TABLES_DIR OUTPUT [--format parquet]   (OUTPUT must not exist)
    python -m probelens stream JOB --servers HOST:PORT --subscribe TOPIC --checkpoint DIR --out DIR
                               [--url TELEMETRY_URL] [--trigger "10 seconds"] [--state-partitions N]
                               [--max-offsets-per-trigger N] [--param key=value ...]
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys

from probelens.plans import capture_jobs, topic_jobs
from probelens.session import build_session

_MODULES = (capture_jobs, topic_jobs)


def batch_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def running_jobs() -> dict:
    from probelens.streaming import jobs as sj
    return {name: fn for name, fn in inspect.getmembers(sj, inspect.isfunction)
            if fn.__module__ == sj.__name__ and inspect.signature(fn).return_annotation in ("StreamJob", sj.StreamJob)}


def _params(fn, pairs: list[str]) -> dict:
    """``key=value`` pairs, converted to the type of each parameter's default."""
    signature = inspect.signature(fn).parameters
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        default = signature[key].default
        if isinstance(default, bool):
            out[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            out[key] = type(default)(value)
        elif isinstance(default, datetime.timedelta):
            out[key] = datetime.timedelta(seconds=float(value))
        elif isinstance(default, tuple):
            out[key] = tuple(v for v in value.split(",") if v)
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="probelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    run.add_argument("--param", action="append")
    st = sub.add_parser("stream")
    st.add_argument("job")
    st.add_argument("--servers", required=True)
    st.add_argument("--mode", default="subscribe", choices=["subscribe", "subscribePattern", "assign"])
    st.add_argument("--subscribe", required=True, help="topics, pattern or assignment JSON")
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--url")
    st.add_argument("--trigger", default="10 seconds")
    st.add_argument("--state-partitions", type=int, default=None,
                    help="state store partitions, fixed in the checkpoint at the first start")
    st.add_argument("--max-offsets-per-trigger", type=int, default=None)
    st.add_argument("--param", action="append")
    ing = sub.add_parser("ingest", help="decode capture files into probe tables, once or as they land")
    ing.add_argument("captures", help="folder of capture files")
    ing.add_argument("vendors", help="MAC registry table")
    ing.add_argument("root", help="where the tables are")
    ing.add_argument("--checkpoint", help="keep watching the folder, with this checkpoint")
    ing.add_argument("--trigger", default="1 minute")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("batch:", " ".join(sorted(batch_jobs())))
        print("stream:", " ".join(sorted(running_jobs())))
        return 0
    spark = build_session()
    if args.command == "ingest":
        from probelens.sources.captures import read_capture_files
        from probelens.streaming.ingest import ingest_to_tables, start_ingest
        vendors = spark.read.parquet(args.vendors)
        if args.checkpoint:
            files = read_capture_files(spark, args.captures, stream=True, max_files_per_trigger=8)
            start_ingest(files, vendors, args.root, args.checkpoint, processing_time=args.trigger).awaitTermination()
        else:
            ingest_to_tables(read_capture_files(spark, args.captures), vendors, args.root)
        return 0
    if args.command == "run":
        fn = batch_jobs()[args.job]
        df = fn(spark, args.tables_dir, **_params(fn, args.param))
        df.write.mode("errorifexists").format(args.format).save(args.output)
        return 0
    from probelens.operators.messages import parse_records
    from probelens.sources.topic import read_topic
    from probelens.streaming.jobs import start_job
    make = running_jobs()[args.job]
    job = make(**_params(make, args.param))
    records = read_topic(spark, args.servers, args.mode, args.subscribe,
                         max_offsets_per_trigger=args.max_offsets_per_trigger)
    query = start_job(job, parse_records(records), args.out, args.checkpoint, url=args.url,
                      available_now=False, processing_time=args.trigger,
                      state_partitions=args.state_partitions)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
