"""Streaming and batch jobs over a data folder, run to completion.

Each function runs its job over the whole landed input into a fresh folder
under the shared checkpoint folder (a stream is drained with an
``availableNow`` trigger) and returns what the job stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import dedup, metrics
from shoppulse.operators.sales import charts_by_date
from shoppulse.operators.startup import classify_startup, rejected_startup, valid_startup
from shoppulse.plans import change_log, table_path
from shoppulse.plans.compaction import replace_dates
from shoppulse.plans.sales import build_sale_detail
from shoppulse.schemas import DEVICE_DAY_COLUMNS
from shoppulse.session import new_run_dir
from shoppulse.sinks.device_days import STORED_COLUMNS as DEVICE_STORED
from shoppulse.sinks.device_days import read_device_days
from shoppulse.sinks.device_registry import read_devices
from shoppulse.sinks.first_days import read_first_days
from shoppulse.sinks.order_state import read_order_state
from shoppulse.sinks.order_table import read_orders
from shoppulse.sinks.quarantine import quarantine_batch, read_quarantine_batches
from shoppulse.sinks.text import read_text_records, write_text_records
from shoppulse.sources.topics import read_topic
from shoppulse.streaming.cdc_job import start_cdc_stream, start_topics_stream
from shoppulse.streaming.dau_job import start_dau_stream
from shoppulse.streaming.dedup_state import start_dedup_state_stream
from shoppulse.streaming.device_registry_job import start_device_registry_stream
from shoppulse.streaming.live_metrics import read_metrics, refresh_dau_metrics, refresh_order_metrics
from shoppulse.streaming.messages_job import read_messages, start_message_stream
from shoppulse.streaming.order_job import start_order_stream
from shoppulse.streaming.order_state_job import start_order_state_stream
from shoppulse.streaming.sale_detail_job import read_sale_detail, start_sale_detail_stream
from shoppulse.streaming.watermarked import start_watermarked_stream

DEVICE_DAY_DDL = (
    "mid string, uid string, appid string, area string, os string, ch string, type string, vs string, "
    "ts bigint, log_hour string, log_date date"
)


def source_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "messages")
    start_message_stream(
        spark, table_path(data_dir, "startup_msgs"), f"{run}/messages", f"{run}/checkpoint"
    ).awaitTermination()
    return read_messages(spark, f"{run}/messages")


def stream_dedup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dedup-state")
    start_dedup_state_stream(
        spark, table_path(data_dir, "startup_msgs"), f"{run}/device_days", f"{run}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(DEVICE_DAY_DDL).parquet(f"{run}/device_days").select(*DEVICE_DAY_COLUMNS)


def stream_dau_watermarked(spark: SparkSession, data_dir: str, delay: str = "2 hours") -> DataFrame:
    run = new_run_dir(spark, "dau-watermarked")
    start_watermarked_stream(
        spark, table_path(data_dir, "startup_msgs"), f"{run}/device_days", f"{run}/checkpoint", delay
    ).awaitTermination()
    return spark.read.schema(DEVICE_DAY_DDL).parquet(f"{run}/device_days").select(*DEVICE_DAY_COLUMNS)


def dau_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the device-day table from every landed message (batch rule).

    Rejected messages go to a quarantine table; the rebuilt dates replace
    only their own ``log_date`` partitions.
    """
    run = new_run_dir(spark, "dau-backfill")
    rebuild_device_days(spark, table_path(data_dir, "startup_msgs"), f"{run}/device_days", f"{run}/quarantine")
    return read_device_days(spark, f"{run}/device_days").select(*DEVICE_DAY_COLUMNS)


def rebuild_device_days(spark: SparkSession, source: str, table: str, quarantine: str) -> None:
    """Rebuild the device-day table from a landed topic by the batch rule.

    Each rebuilt date replaces that date as a whole (every stream piece of it)
    by the same staged folder swap as compaction; dates the topic does not
    cover are left alone. Run it while the stream job is stopped.
    """
    classified = classify_startup(read_topic(spark, source))
    highest = read_quarantine_batches(spark, quarantine).agg(F.max("batch_id")).first()[0]
    quarantine_batch(spark, rejected_startup(classified), quarantine, 0 if highest is None else highest + 1)
    kept = dedup.first_per_device_day(valid_startup(classified))
    out = kept.select(
        *[c for c in DEVICE_DAY_COLUMNS if c != "log_date"],
        F.lit(None).cast("bigint").alias("arrival_window"),
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        "log_date",
    )
    replace_dates(spark, table, out, "log_date", DEVICE_STORED, "mid")


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streams with the metrics refresh after each micro-batch."""
    run = new_run_dir(spark, "live-metrics")
    metrics_path = f"{run}/metrics"
    start_dau_stream(
        spark,
        table_path(data_dir, "startup_msgs"),
        f"{run}/device_days",
        f"{run}/startup_quarantine",
        f"{run}/startup_checkpoint",
        after_batch=lambda s, _b, dates: refresh_dau_metrics(s, f"{run}/device_days", metrics_path, dates),
    ).awaitTermination()
    start_order_stream(
        spark,
        table_path(data_dir, "order_msgs"),
        f"{run}/orders",
        f"{run}/order_quarantine",
        f"{run}/order_checkpoint",
        after_batch=lambda s, _b, dates: refresh_order_metrics(s, f"{run}/orders", metrics_path, dates),
    ).awaitTermination()
    return read_metrics(spark, metrics_path)


def sink_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order JSON messages to a text folder and read them back."""
    path = f"{new_run_dir(spark, 'order-topic')}/order"
    write_text_records(change_log.cdc_rows_to_json(spark, data_dir), path)
    return read_text_records(spark, path)


def stream_cdc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "cdc")
    start_cdc_stream(
        spark, table_path(data_dir, "change_entries"), f"{run}/order_topic", f"{run}/checkpoint"
    ).awaitTermination()
    return spark.read.schema("seq bigint, row_pos int, value string").parquet(f"{run}/order_topic")


def stream_sale_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines, orders and users into the sale-detail table; read it back."""
    run = new_run_dir(spark, "sale-detail-stream")
    landed = [table_path(data_dir, name) for name in ("order_detail", "order_msgs", "user_info", "sku_info")]
    start_sale_detail_stream(spark, *landed, f"{run}/tables", f"{run}/checkpoint").awaitTermination()
    return read_sale_detail(spark, f"{run}/tables/sale_detail")


def sale_detail_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'sale-detail')}/sale_detail"
    build_sale_detail(spark, data_dir, path)
    return read_sale_detail(spark, path)


def order_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow every order through the change log; return the latest state of each."""
    run = new_run_dir(spark, "order-state")
    start_order_state_stream(
        spark, table_path(data_dir, "change_entries"), f"{run}/orders", f"{run}/quarantine", f"{run}/checkpoint"
    ).awaitTermination()
    return read_order_state(spark, f"{run}/orders")


def device_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the table of devices from start-up messages; return one row per device."""
    run = new_run_dir(spark, "device-registry")
    start_device_registry_stream(
        spark, table_path(data_dir, "startup_msgs"), f"{run}/devices", f"{run}/quarantine", f"{run}/checkpoint"
    ).awaitTermination()
    return read_devices(spark, f"{run}/devices")


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streams into stored tables, then report every date's key figures from these."""
    run = new_run_dir(spark, "daily-report")
    start_dau_stream(
        spark, table_path(data_dir, "startup_msgs"), f"{run}/device_days", f"{run}/startup_quarantine",
        f"{run}/startup_checkpoint", first_days_path=f"{run}/first_days",
    ).awaitTermination()
    start_order_stream(
        spark, table_path(data_dir, "order_msgs"), f"{run}/orders", f"{run}/order_quarantine", f"{run}/order_checkpoint"
    ).awaitTermination()
    new = read_first_days(spark, f"{run}/first_days").groupBy(F.col("first_date").alias("log_date")).agg(
        F.count("*").alias("new_devices")
    )
    active = metrics.dau_total(read_device_days(spark, f"{run}/device_days"))
    return metrics.day_over_day(active, new, metrics.gmv_total(read_orders(spark, f"{run}/orders")))


def sale_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sale-detail stream, then draw every date's age and gender charts from its table."""
    return charts_by_date(stream_sale_detail_join(spark, data_dir))


def cdc_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the change log to the order, order-line and user topics; read the messages back."""
    run = new_run_dir(spark, "cdc-topics")
    start_topics_stream(
        spark, table_path(data_dir, "change_entries"), f"{run}/topics", f"{run}/checkpoint"
    ).awaitTermination()
    messages = spark.read.schema("seq bigint, row_pos int, value string, topic string").parquet(f"{run}/topics")
    return messages.select("seq", "row_pos", "topic", F.from_json("value", "map<string,string>").alias("members"))
