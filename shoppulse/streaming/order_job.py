"""New-order messages -> order table, upserted by id, one micro-batch at a time.

Per micro-batch: parse and validate (bad messages to the quarantine), fold
copies, drop messages that an earlier batch took in, keep the newest message per
id, then upsert into the order table (:mod:`shoppulse.sinks.order_table`). No order is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.orders import classify_orders, latest_versions, rejected_orders, valid_orders
from shoppulse.operators.startup import text_of_rejected
from shoppulse.sinks.device_days import batch_dates
from shoppulse.sinks.message_log import MESSAGE_LOG, log_messages, new_messages
from shoppulse.sinks.order_table import message_log_path, read_order_versions, upsert_orders
from shoppulse.sinks.quarantine import quarantine_batch, read_quarantine_batches
from shoppulse.sinks.storage import first_batch, read_table
from shoppulse.sources.topics import MESSAGE_KEY, read_topic_stream

BatchHook = Callable[[SparkSession, int, list], None]


def process_order_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str
) -> list:
    """Run one micro-batch; returns the creation dates whose rows changed."""
    # Parsed once for both the quarantine and the kept rows. Cached by message, so that its
    # partitions do not depend on how large the landed files are.
    classified = text_of_rejected(classify_orders(batch)).repartition(*MESSAGE_KEY).persist()
    quarantine_batch(spark, rejected_orders(classified), quarantine_path, batch_id)
    log, orders = message_log_path(table_path), valid_orders(classified)
    versions = latest_versions(new_messages(spark, log, orders, batch_id))
    winners = upsert_orders(spark, table_path, versions, batch_id)
    log_messages(log, orders, batch_id)
    touched = winners.select(F.explode(F.array("create_date", "old_date")).alias("day"))
    dates = batch_dates(touched, "day")
    winners.unpersist()
    classified.unpersist()
    return dates


def start_order_stream(
    spark: SparkSession,
    source: DataFrame | str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    after_batch: BatchHook | None = None,
) -> StreamingQuery:
    """Start the job. ``source`` is a landed-topic path or a streaming DataFrame."""
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source

    log = read_table(spark, message_log_path(table_path), MESSAGE_LOG)
    stored = read_order_versions(spark, table_path), log, read_quarantine_batches(spark, quarantine_path)
    first = first_batch(spark, checkpoint_path, *stored)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        dates = process_order_batch(spark, batch, first + batch_id, table_path, quarantine_path)
        if after_batch is not None:
            after_batch(spark, first + batch_id, dates)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
