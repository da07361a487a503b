"""The probe message topic as a DataFrame, batch or stream.

On a cluster the topic is a Kafka topic read with Spark's ``kafka`` source.  The
same record layout (``key, value, topic, partition, offset, timestamp,
timestamp_type``) can also be read from a table or a folder of files, which is
how topic dumps are replayed and how this package is tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelens.functions.text import binary_to_text

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

SUBSCRIBE_MODES = ("subscribe", "subscribePattern", "assign")


def read_options(servers: str, mode: str, topics: str, stream: bool = True, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None, options: dict[str, str] | None = None) -> dict[str, str]:
    """The Kafka source's options for ``read_topic``; ``options`` adds to them or overrides them."""
    if mode not in SUBSCRIBE_MODES:
        raise ValueError(f"mode must be one of {SUBSCRIBE_MODES}, not {mode!r}")
    own = {"kafka.bootstrap.servers": servers, mode: topics, "startingOffsets": starting_offsets}
    if not stream:
        own["endingOffsets"] = "latest"
    elif max_offsets_per_trigger:
        own["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return own | (options or {})


def read_topic(spark: SparkSession, servers: str, mode: str, topics: str,
               stream: bool = True, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka by topic list, pattern or explicit partitions.

    ``mode`` is ``subscribe`` (comma-separated topics), ``subscribePattern``
    (a Java regex) or ``assign`` (JSON such as ``{"wifi.probes":[0,1]}``).
    ``max_offsets_per_trigger`` bounds each micro-batch, which keeps catch-up
    after downtime from producing one huge batch.  Needs the spark-sql-kafka
    connector on the classpath.
    """
    chosen = read_options(servers, mode, topics, stream, starting_offsets, max_offsets_per_trigger, options)
    return (spark.readStream if stream else spark.read).format("kafka").options(**chosen).load()


def read_topic_dump(spark: SparkSession, path: str, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records stored as Parquet (a table or a folder of dump files)."""
    if not stream:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def topic_messages(records: DataFrame) -> DataFrame:
    """Position, append time and value as strict UTF-8 text of each record.

    The key is dropped; an invalid or null value becomes NULL text.
    """
    return records.select(
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        binary_to_text(F.col("value")).alias("value"),
    )
