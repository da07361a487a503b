"""The MAC vendor registry: ``prefix`` (lowercase hex, ``bits / 4`` digits), ``bits``, ``vendor``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vendors(spark: SparkSession, path: str) -> DataFrame:
    """Load the registry from Parquet."""
    return spark.read.parquet(path)


def clean_vendors(vendors: DataFrame) -> DataFrame:
    """One row per (prefix, bits): exact repeats would multiply joined rows."""
    return (vendors
            .select(F.lower("prefix").alias("prefix"), F.col("bits").cast("int").alias("bits"), "vendor")
            .where(F.col("prefix").isNotNull() & F.col("bits").isNotNull())
            .dropDuplicates(["prefix", "bits"]))
