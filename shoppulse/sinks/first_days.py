"""Each device's first active date, so that new devices of a date are counted from that date alone.

A device is filed under its first date. When a late record shows an earlier one, it is
filed there as well, and a row with ``moved`` set is put under the old date. First dates
only ever get earlier, so a device that moved away never returns.

Layout ``<table>/first_date=D/batch_id=B/``. A micro-batch looks up its own devices in what
earlier batches stored, so running it again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sinks.storage import overwrite_partitions, read_table

FIRST_DAYS = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("moved", T.BooleanType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def update_first_days(spark: SparkSession, path: str, device_days: DataFrame, batch_id: int) -> None:
    """Merge the batch's (mid, log_date) pairs into the stored first dates."""
    first = device_days.groupBy("mid").agg(F.min("log_date").alias("first_date"))
    known = read_table(spark, path, FIRST_DAYS).where((F.col("batch_id") < batch_id) & ~F.col("moved"))
    known = known.join(first.select("mid"), "mid", "left_semi").groupBy("mid").agg(F.min("first_date").alias("old_date"))
    earlier = first.join(known, "mid", "left").where("old_date is null or first_date < old_date")
    # One row under the new first date, and one under the old date if there was one.
    filed = F.expr("stack(2, false, first_date, true, old_date) as (moved, first_date)")
    out = earlier.select("mid", filed).where("first_date is not null")
    out = out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    overwrite_partitions(out, path, ["first_date", "batch_id"])


def first_seen_on(spark: SparkSession, path: str, date) -> DataFrame:
    """The devices (mid) whose first active date is ``date``; only that date's folder is read."""
    return read_first_days(spark, path).where(F.col("first_date") == F.lit(date).cast("date")).select("mid")


def read_first_days(spark: SparkSession, path: str) -> DataFrame:
    """Every device (mid) with its first_date."""
    filed = read_table(spark, path, FIRST_DAYS).groupBy("first_date", "mid").agg(F.max("moved").alias("moved"))
    return filed.where(~F.col("moved")).select("mid", "first_date")
