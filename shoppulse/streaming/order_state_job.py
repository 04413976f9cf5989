"""Change log -> latest state of every order, one micro-batch at a time.

The order topic carries new orders only. This job follows updates too, so payments,
cancellations and corrections show. Versions without an order id go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.cdc import has_id, order_versions
from shoppulse.sinks.message_log import MESSAGE_LOG, log_messages, new_messages
from shoppulse.sinks.order_state import entry_log_path, store_versions
from shoppulse.sinks.storage import first_batch, overwrite_partitions, read_table
from shoppulse.sources.change_log import read_change_log_stream, subscribe


def process_change_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str, database: str = "shopdb"
) -> None:
    """Run one micro-batch of log entries."""
    # The change log is kept like a topic of one partition, whose offsets are the log positions.
    entries = subscribe(batch, database).withColumns({"kafka_partition": F.lit(0), "kafka_offset": F.col("seq")}).persist()
    log = entry_log_path(table_path)
    versions = order_versions(new_messages(spark, log, entries, batch_id)).persist()
    nameless = versions.where(~has_id()).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    overwrite_partitions(nameless, quarantine_path, ["batch_id"])
    store_versions(table_path, versions.where(has_id()), batch_id)
    log_messages(log, entries, batch_id)
    versions.unpersist()
    entries.unpersist()


def start_order_state_stream(
    spark: SparkSession,
    source: DataFrame | str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    database: str = "shopdb",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job. ``source`` is a landed change log or a streaming DataFrame."""
    stream = read_change_log_stream(spark, source) if isinstance(source, str) else source
    first = first_batch(spark, checkpoint_path, read_table(spark, entry_log_path(table_path), MESSAGE_LOG))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        process_change_batch(spark, batch, first + batch_id, table_path, quarantine_path, database)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
