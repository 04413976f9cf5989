"""Order jobs and order-value reports over landed new-order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import metrics
from shoppulse.operators import orders as ops
from shoppulse.plans import table_path
from shoppulse.plans.tables import stored_table
from shoppulse.schemas import BASE_PROVINCE, ORDER_COLUMNS
from shoppulse.session import new_run_dir
from shoppulse.sinks.order_table import DATA_COLUMNS, read_orders
from shoppulse.sinks.quarantine import fold_copies, read_quarantine
from shoppulse.sinks.storage import COMPACTED_BATCH, overwrite_partitions
from shoppulse.sources.topics import earliest_copy, read_topic
from shoppulse.streaming.order_job import start_order_stream

STORED_ORDER_VIEW = [
    "id",
    "province_id",
    "user_id",
    "order_status",
    "total_amount",
    "create_time",
    "create_date",
    "create_hour",
]


# Columns shown by the upsert and compaction reports.
UPSERT_VIEW = [
    "id",
    "user_id",
    "province_id",
    "order_status",
    "total_amount",
    "create_time",
    "create_date",
    "create_hour",
]


def landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "order_msgs"))


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders, one row per message, with the message's earliest arrival."""
    records = ops.parse_orders(landed_orders(spark, data_dir))
    return earliest_copy(records, ORDER_COLUMNS).select(*ops.PARSED_COLUMNS)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the order table holds after every message: latest per id."""
    return ops.latest_orders(ops.parse_orders(landed_orders(spark, data_dir)))


def stored_orders(spark: SparkSession, data_dir: str) -> str:
    """The path of the order table over the landed topic."""

    def build(spark: SparkSession, data_dir: str, path: str) -> None:
        versions = ops.latest_versions(ops.parse_orders(landed_orders(spark, data_dir)))
        rows = versions.withColumn("deleted", F.lit(False)).select(*DATA_COLUMNS, "create_date")
        rows = rows.withColumn("batch_id", F.lit(COMPACTED_BATCH).cast("bigint"))
        overwrite_partitions(rows, path, ["create_date", "batch_id"])

    return stored_table(spark, data_dir, "orders", ["order_msgs"], build)


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_records(spark, data_dir)


def reject_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected order messages to a quarantine table and read it back."""
    path = f"{new_run_dir(spark, 'order-quarantine')}/quarantine"
    rejected = fold_copies(ops.reject_orders(landed_orders(spark, data_dir)))
    overwrite_partitions(rejected.withColumn("batch_id", F.lit(0).cast("bigint")), path, ["batch_id"])
    return read_quarantine(spark, path)


def split_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_records(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "id", "create_time", "create_date", "create_hour"
    )


def gmv_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.gmv_total(current_orders(spark, data_dir))


def gmv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.gmv_hourly(current_orders(spark, data_dir))


def run_order_stream(spark: SparkSession, data_dir: str) -> str:
    """Run the order stream over the landed topic until drained; returns its folder."""
    run = new_run_dir(spark, "stream-orders")
    query = start_order_stream(
        spark,
        table_path(data_dir, "order_msgs"),
        f"{run}/orders",
        f"{run}/quarantine",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return run


def stream_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_order_stream(spark, data_dir)
    return read_orders(spark, f"{run}/orders")


def sink_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_order_job(spark, data_dir).select(*UPSERT_VIEW)


def scan_orders_by_date(spark: SparkSession, data_dir: str, date: str = "2026-03-15") -> DataFrame:
    run = run_order_stream(spark, data_dir)
    return read_orders(spark, f"{run}/orders", date).select(*STORED_ORDER_VIEW)


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders and their exact amount per creation date and order status."""
    return current_orders(spark, data_dir).groupBy("create_date", "order_status").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("double").alias("amount")
    )


def gmv_by_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value per creation date and province, with the province name.

    The province table is small (one row per province), so the planner
    broadcasts it; orders of unknown provinces keep a NULL name.
    """
    provinces = spark.read.schema(BASE_PROVINCE).parquet(table_path(data_dir, "base_province")).select(
        F.col("id").cast("string").alias("province_id"), F.trim("name").alias("name")
    )
    per_province = current_orders(spark, data_dir).groupBy("create_date", "province_id").agg(
        F.sum("total_amount").cast("double").alias("gmv")
    )
    return per_province.join(provinces, "province_id", "left").select("create_date", "province_id", "name", "gmv")
