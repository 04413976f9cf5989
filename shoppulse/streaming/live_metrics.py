"""A metrics table kept current as the device-day and order streams advance.

Rows are ``(metric, day, hour, value)``: per day one row with ``hour`` NULL
(the day's total) and one row per hour. After each micro-batch of either
stream, only the dates that batch touched are recomputed from the stored
table (a date-pruned read). The metrics table is small (at most 25 rows per
day and metric) and partitioned by metric: the touched days' rows are swapped
into the metric's partition, so a day that lost all its orders simply drops
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import metrics
from shoppulse.session import materialize
from shoppulse.sinks.device_days import read_device_days
from shoppulse.sinks.order_table import read_orders
from shoppulse.sinks.storage import overwrite_partitions, read_table

METRICS_TABLE = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("metric", T.StringType()),
    ]
)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, METRICS_TABLE).select("metric", "day", "hour", "value")


def _metric_rows(metric: str, daily: DataFrame, hourly: DataFrame, day: str, hour: str, value: str, hvalue: str):
    day_rows = daily.select(
        F.col(day).alias("day"), F.lit(None).cast("string").alias("hour"), F.col(value).cast("double").alias("value")
    )
    hour_rows = hourly.select(
        F.col(day).alias("day"), F.col(hour).alias("hour"), F.col(hvalue).cast("double").alias("value")
    )
    return day_rows.unionByName(hour_rows).withColumn("metric", F.lit(metric))


def _replace_days(spark: SparkSession, path: str, metric: str, rows: DataFrame, dates: list) -> None:
    """Swap the rows of ``dates`` in the metric's partition for ``rows``."""
    kept = read_table(spark, path, METRICS_TABLE).where(
        (F.col("metric") == F.lit(metric)) & ~F.col("day").isin(dates)
    )
    # The rewrite replaces the partition this plan reads: materialise it first.
    merged = materialize(kept.unionByName(rows.select(*[f.name for f in METRICS_TABLE.fields])))
    overwrite_partitions(merged, path, ["metric"])


def refresh_dau_metrics(spark: SparkSession, device_table: str, metrics_path: str, dates: list) -> None:
    if not dates:
        return
    device_days = read_device_days(spark, device_table).where(F.col("log_date").isin(dates))
    rows = _metric_rows(
        "dau", metrics.dau_total(device_days), metrics.dau_hourly(device_days),
        "log_date", "log_hour", "dau", "ct",
    )
    _replace_days(spark, metrics_path, "dau", rows, dates)


def refresh_order_metrics(spark: SparkSession, order_table: str, metrics_path: str, dates: list) -> None:
    if not dates:
        return
    current = read_orders(spark, order_table, dates=dates)
    rows = _metric_rows(
        "order_amount", metrics.gmv_total(current), metrics.gmv_hourly(current),
        "create_date", "create_hour", "gmv", "sum_amount",
    )
    _replace_days(spark, metrics_path, "order_amount", rows, dates)
