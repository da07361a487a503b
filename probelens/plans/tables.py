"""Input tables of the jobs, read by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelens.operators.ingest import decoded_probes, ingest_probes
from probelens.operators.messages import parse_records
from probelens.sources.captures import spread_files
from probelens.sources.topic import topic_messages

CAPTURE_FILES = "capture_files"
PROBE_MESSAGES = "probe_messages"
MAC_VENDORS = "mac_vendors"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def capture_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored capture files, spread over tasks when stored in few row groups."""
    return spread_files(read_table(spark, tables_dir, CAPTURE_FILES))


def vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MAC_VENDORS)


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROBE_MESSAGES)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with the value as text (see topic_messages)."""
    return topic_messages(topic_records(spark, tables_dir))


def parsed(spark: SparkSession, tables_dir: str, quoted: bool = False) -> DataFrame:
    """Topic records parsed into probe rows."""
    return parse_records(topic_records(spark, tables_dir), quoted)


def capture_probes(spark: SparkSession, tables_dir: str, charset: str = "utf-8") -> DataFrame:
    """Probes decoded from the capture files, with vendors."""
    return ingest_probes(capture_files(spark, tables_dir), vendors(spark, tables_dir), charset)


def capture_probes_without_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes decoded from the capture files, for jobs that never read the vendor."""
    return decoded_probes(capture_files(spark, tables_dir))
