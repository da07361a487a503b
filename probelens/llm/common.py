"""Helpers shared by the operators: scratch tables, size-checked broadcasts, folds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.session import scratch_path

# Rows of a key table (a few dozen bytes each) that may be broadcast: about 50 MB.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back.

    This cuts lineage like a checkpoint, and the copy survives the loss of
    executors because the folder is shared.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df``, a stored table, has at most ``max_rows`` rows.

    A larger table is returned as it is, and Spark shuffles the join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row, from the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def code_points(text: bytes) -> np.ndarray:
    """Code points before each byte offset of UTF-8 ``text``, its end included."""
    starts = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate(([0], np.cumsum(starts)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id, text, label) of at most ``limit`` labelled documents, to fit a model on.

    The sample is drawn by the hash of the id, so it is the same in every run.
    Rows with a null id, label or text are left out.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    drawn = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(limit)
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id").dropna()
