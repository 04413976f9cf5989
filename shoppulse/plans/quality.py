"""Data-quality report over both landed topics: rejected messages by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timeparts import utc_date_of
from shoppulse.operators.orders import classify_orders, rejected_orders
from shoppulse.operators.startup import classify_startup, rejected_startup
from shoppulse.plans import table_path
from shoppulse.sources.topics import earliest_copy, read_topic


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic, UTC arrival date and reason (one per message)."""
    startup = earliest_copy(
        rejected_startup(classify_startup(read_topic(spark, table_path(data_dir, "startup_msgs")))), ["reason"]
    ).withColumn("topic", F.lit("startup"))
    orders = earliest_copy(
        rejected_orders(classify_orders(read_topic(spark, table_path(data_dir, "order_msgs")))), ["reason"]
    ).withColumn("topic", F.lit("order"))
    return (
        startup.unionByName(orders)
        .groupBy("topic", utc_date_of(F.col("arrival_ts")).alias("arrival_date"), "reason")
        .agg(F.count("*").alias("messages"))
    )
