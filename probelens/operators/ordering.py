"""Global numbering and rank without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted by the ordering (Spark
samples the full composite key, so even a timestamp shared by a third of the
rows is split across tasks), each row is tagged with its partition and
position, and a per-partition count (one row per partition, a proven bound)
gives each partition's starting offset.  The tagged rows are checkpointed so
that positions stay stable if an executor is lost and a stage recomputes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column | str], name: str = "seq") -> DataFrame:
    """Add ``name``: 1-based position of each row in the total ``order``.

    ``order`` must be a total order (unique keys) for the numbering to be
    deterministic.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_base") + position + 1)
            .drop("_pid", "_mid", "_base"))


def take_ranked(df: DataFrame, order: list[Column | str], k: int, skip: int = 0,
                name: str = "rank") -> DataFrame:
    """Rows at positions ``skip+1 .. skip+k`` of ``order`` with their position.

    A top-k: Spark keeps only ``skip + k`` rows per task before merging, so the
    single-partition window below sees at most ``k`` rows.
    """
    top = df.orderBy(*order).offset(skip).limit(k) if skip else df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(name, (F.row_number().over(w) + skip).cast("int"))
