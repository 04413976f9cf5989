"""Stored seen set: one row per (log_date, mid) with its first arrival window.

Adding keys merges them into the stored dates they touch (smallest window
wins) and rewrites only those date partitions, so adding the same keys again
changes nothing and nothing ever leaves the set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.session import materialize
from shoppulse.sinks.device_days import batch_dates
from shoppulse.sinks.storage import overwrite_partitions, read_table

SEEN_TABLE = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("first_window", T.LongType()),
        T.StructField("log_date", T.DateType()),
    ]
)


def read_seen_set(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SEEN_TABLE).select("log_date", "mid", "first_window")


def update_seen_set(spark: SparkSession, path: str, keys: DataFrame) -> None:
    """Merge ``(log_date, mid, first_window)`` rows into the stored set."""
    keys = keys.persist()
    dates = batch_dates(keys, "log_date")
    stored = read_seen_set(spark, path).where(F.col("log_date").isin(dates))
    merged = (
        stored.unionByName(keys.select("log_date", "mid", "first_window"))
        .groupBy("log_date", "mid")
        .agg(F.min("first_window").alias("first_window"))
    )
    # The overwrite replaces partitions this plan reads, so materialise the
    # merge in the shared checkpoint folder first.
    merged = materialize(merged)
    overwrite_partitions(merged.select("mid", "first_window", "log_date"), path, ["log_date"])
    keys.unpersist()
