"""Running streaming queries with exactly-once result tables.

Every query writes through ``foreachBatch``: micro-batch ``N`` goes to
``<out>/epoch=N`` with overwrite, so replaying a batch after a failure rewrites
the same folder instead of adding rows.  Append queries accumulate epochs;
complete-mode queries hold the whole running result in each epoch; the latest
finished one is the current answer, and a run keeps its last two.  Extra per-batch actions (console, HTTP
telemetry) run after the result is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchAction = Callable[[DataFrame, int], None]


def start_query(stream: DataFrame, out: str, checkpoint: str, mode: str,
                actions: tuple[BatchAction, ...] = (), transform: Callable[[DataFrame], DataFrame] | None = None,
                available_now: bool = True, processing_time: str | None = None,
                query_name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` in ``mode`` ("append", "complete" or "update") writing epochs under ``out``.

    ``transform`` turns each micro-batch (a batch DataFrame) into the rows to
    store, for steps streams do not allow, such as ranking.
    ``state_partitions`` sets the shuffle (and state store) partitions of a new
    query; Spark fixes that number in the checkpoint at the first run, so it
    should fit the expected state, not the size of one micro-batch.
    """

    written: list[str] = []

    def on_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()  # a transform may read it more than once
        rows = transform(batch).persist() if transform else batch
        try:
            rows.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
            if f"{out}/epoch={epoch}" not in written:
                written.append(f"{out}/epoch={epoch}")
            if mode == "complete" and len(written) > 2:
                _remove(batch.sparkSession, written.pop(0))
            for action in actions:
                action(rows, epoch)
        finally:
            rows.unpersist()
            batch.unpersist()

    writer = (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if not state_partitions:
        return writer.start()
    # The query runs on a copy of the session's settings taken at start, so
    # the setting is restored for everything else right after.
    spark, key = stream.sparkSession, "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _remove(spark: SparkSession, folder: str) -> None:
    """Drop a whole result that this run wrote and two later ones replace."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def list_epochs(spark: SparkSession, out: str) -> list[int]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        # A folder without the marker is still being written, or was given up.
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith("epoch=") and fs.exists(done):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_result(spark: SparkSession, out: str, schema: StructType, mode: str,
                key: tuple[str, ...] = ()) -> DataFrame:
    """Final result from the epoch folders.

    append: every epoch's rows; complete: the latest epoch; update: for each
    ``key``, its row from the latest epoch that updated it.
    """
    epochs = list_epochs(spark, out)
    if not epochs:
        return spark.createDataFrame([], schema)
    if mode == "complete":
        return spark.read.schema(schema).parquet(f"{out}/epoch={epochs[-1]}")
    names = [f.name for f in schema.fields]
    rows = spark.read.option("basePath", out).parquet(*[f"{out}/epoch={e}" for e in epochs])
    if mode == "update":
        latest = Window.partitionBy(*key).orderBy(F.col("epoch").desc())
        rows = rows.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
    return rows.select(*[F.col(n).cast(f.dataType) for n, f in zip(names, schema.fields)])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
