"""Change-log forwarding: new orders of the subscribed database as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import cdc
from shoppulse.plans import table_path
from shoppulse.session import new_run_dir
from shoppulse.sources.change_log import read_change_log, subscribe
from shoppulse.streaming.cdc_job import start_subscription_stream

SUBSCRIBED_DB = "shopdb"
SUBSCRIBED_ENTRY = (
    "seq bigint, db string, tbl string, entry_type string, event_type string, execute_ts timestamp, n_rows int"
)


def _entries(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    return subscribe(read_change_log(spark, table_path(data_dir, "change_entries")), database)


def source_change_log(spark: SparkSession, data_dir: str, database: str = SUBSCRIBED_DB) -> DataFrame:
    """Read the change log as a stream (declared nested schema, seq dedup in
    checkpointed state) into a folder, and read the landed entries back."""
    run = new_run_dir(spark, "change-log")
    start_subscription_stream(
        spark, table_path(data_dir, "change_entries"), f"{run}/entries", f"{run}/checkpoint", database
    ).awaitTermination()
    return spark.read.schema(SUBSCRIBED_ENTRY).parquet(f"{run}/entries")


def cdc_filter_row_data(spark: SparkSession, data_dir: str, database: str = SUBSCRIBED_DB) -> DataFrame:
    return cdc.filter_row_data(_entries(spark, data_dir, database)).select("seq", "tbl", "event_type", "n_rows")


def _routed(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    return cdc.route_inserts(cdc.filter_row_data(_entries(spark, data_dir, database)))


def cdc_route_inserts(spark: SparkSession, data_dir: str, database: str = SUBSCRIBED_DB) -> DataFrame:
    return _routed(spark, data_dir, database).select("seq", "tbl", "event_type", "topic", "n_rows")


def cdc_after_images(spark: SparkSession, data_dir: str, database: str = SUBSCRIBED_DB) -> DataFrame:
    return cdc.after_images(_routed(spark, data_dir, database))


def cdc_rows_to_json(spark: SparkSession, data_dir: str, database: str = SUBSCRIBED_DB) -> DataFrame:
    return cdc.rows_to_json(cdc.after_images(_routed(spark, data_dir, database)))


def cdc_order_updates(spark: SparkSession, data_dir: str, database: str = SUBSCRIBED_DB) -> DataFrame:
    """Updates and deletes of orders per UTC date: changes that the order topic does not carry."""
    return cdc.order_updates(cdc.filter_row_data(_entries(spark, data_dir, database)))


def order_status_flow(spark: SparkSession, data_dir: str, database: str = SUBSCRIBED_DB) -> DataFrame:
    """How often orders move between two statuses, and how long they stayed in the first."""
    return cdc.status_moves(cdc.order_versions(_entries(spark, data_dir, database)))
