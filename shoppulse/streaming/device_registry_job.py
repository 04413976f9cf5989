"""Start-up messages -> table of devices, one micro-batch at a time.

Per micro-batch: parse and validate (bad messages to the quarantine), fold copies, drop
messages that an earlier batch took in, and add what is left to the table. No message is
dropped for lateness, so one can move a device's first date back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.startup import REJECT_COLUMNS, classify_startup, text_of_rejected
from shoppulse.schemas import STARTUP_TEXT_FIELDS
from shoppulse.sinks.device_registry import message_log_path, store_activity
from shoppulse.sinks.message_log import MESSAGE_LOG, log_messages, new_messages
from shoppulse.sinks.quarantine import quarantine_batch, read_quarantine_batches
from shoppulse.sinks.storage import first_batch, read_table
from shoppulse.sources.topics import MESSAGE_KEY, read_topic_stream


def process_registry_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str
) -> None:
    """Run one micro-batch."""
    # Cached with copies folded, so its partitions do not depend on how large the landed files are.
    fields = [*STARTUP_TEXT_FIELDS, "ts", "log_date"]
    copies = text_of_rejected(classify_startup(batch)).groupBy(*MESSAGE_KEY, F.col("reason").isNull().alias("valid"))
    earliest = copies.agg(F.min(F.struct("arrival_ts", *fields, "value", "reason")).alias("_c"))
    messages = earliest.select(*MESSAGE_KEY, "_c.*").persist()
    quarantine_batch(spark, messages.where("reason IS NOT NULL").select(*REJECT_COLUMNS), quarantine_path, batch_id)
    records = messages.where("reason IS NULL").drop("value", "reason")
    log = message_log_path(table_path)
    store_activity(table_path, new_messages(spark, log, records, batch_id), batch_id)
    log_messages(log, records, batch_id)
    messages.unpersist()


def start_device_registry_stream(
    spark: SparkSession,
    source: DataFrame | str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job. ``source`` is a landed-topic path or a streaming DataFrame."""
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source
    stored = read_table(spark, message_log_path(table_path), MESSAGE_LOG), read_quarantine_batches(spark, quarantine_path)
    first = first_batch(spark, checkpoint_path, *stored)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        process_registry_batch(spark, batch, first + batch_id, table_path, quarantine_path)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
