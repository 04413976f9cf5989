"""A table of every device: when it was first and last active, how much, and its current version.

Layout ``<table>/mid_block=K/batch_id=B/``: a micro-batch adds one row per device-day that it
saw, with the number of starts and the latest record. Readers fold these rows to one per
device. Messages that an earlier batch took in are skipped (:mod:`shoppulse.sinks.message_log`),
so the table does not depend on how the stream is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators.dedup import tie_order
from shoppulse.schemas import STARTUP_TIE_FIELDS
from shoppulse.sinks.storage import overwrite_partitions, read_table

MID_BLOCKS = 64
CURRENT = ["uid", "area", "os", "ch", "vs"]
DEVICE_ACTIVITY = T.StructType(
    [T.StructField("mid", T.StringType()), T.StructField("log_date", T.DateType()), T.StructField("starts", T.LongType())]
    + [T.StructField("ts", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in STARTUP_TIE_FIELDS]
    + [T.StructField("mid_block", T.LongType()), T.StructField("batch_id", T.LongType())]
)


def message_log_path(path: str) -> str:
    """Inside the table's folder; readers of the table skip names with an underscore."""
    return f"{path}/_messages"


def _latest():
    """The record with the greatest ``ts``, ties to the smallest fields with NULL last."""
    return F.min(F.struct((-F.col("ts")).alias("_newest"), *tie_order(), "ts")).alias("_k")


def store_activity(path: str, records: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's records, one per message, none of which an earlier batch took in."""
    per_day = records.groupBy("mid", "log_date").agg(F.count("*").alias("starts"), _latest())
    rows = per_day.select("mid", "log_date", "starts", *[f"_k.{name}" for name in ["ts", *STARTUP_TIE_FIELDS]])
    rows = rows.withColumn("mid_block", F.pmod(F.xxhash64("mid"), F.lit(MID_BLOCKS)))
    overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["mid_block", "batch_id"])


def read_devices(spark: SparkSession, path: str) -> DataFrame:
    """One row per device."""
    activity = read_table(spark, path, DEVICE_ACTIVITY)
    days = activity.groupBy("mid", "log_date").agg(F.sum("starts").alias("starts"), _latest())
    days = days.select("mid", "log_date", "starts", *[f"_k.{name}" for name in ["ts", *STARTUP_TIE_FIELDS]])
    devices = days.groupBy("mid").agg(
        F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"), F.count("*").alias("active_days"),
        F.sum("starts").alias("starts"), _latest(),
    )
    return devices.select("mid", "first_date", "last_date", "active_days", "starts", *[f"_k.{name}" for name in CURRENT])
