"""Change log -> order-topic JSON messages, as one append-only streaming query.

Subscribe to one database (entries of a repeated ``seq`` kept once, with the
dedup state checkpointed), keep ROWDATA, route order-table INSERTs, flatten to
one record per inserted row and render it as JSON. The sink is the Kafka
order topic when a connector is present, or a Parquet folder written by the
exactly-once file sink; both are restarted from the checkpoint after the last
published batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators import cdc
from shoppulse.sources.change_log import read_change_log_stream, subscribe


def order_messages(entries: DataFrame, database: str) -> DataFrame:
    """(seq, row_pos, value) for every inserted order row of ``database``."""
    routed = cdc.route_inserts(cdc.filter_row_data(subscribe(entries, database)))
    return cdc.rows_to_json(cdc.after_images(routed))


def start_cdc_stream(
    spark: SparkSession,
    source: DataFrame | str,
    output_path: str,
    checkpoint_path: str,
    database: str = "shopdb",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish to a folder: one Parquet record (seq, row_pos, value) per message."""
    stream = read_change_log_stream(spark, source) if isinstance(source, str) else source
    return (
        order_messages(stream, database)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_topics_stream(
    spark: SparkSession,
    source: DataFrame | str,
    output_path: str,
    checkpoint_path: str,
    database: str = "shopdb",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish to all shop topics, each a folder ``<output_path>/topic=T`` of records (seq, row_pos, value)."""
    stream = read_change_log_stream(spark, source) if isinstance(source, str) else source
    routed = cdc.route_to_topics(cdc.filter_row_data(subscribe(stream, database)))
    return (
        cdc.rows_to_json(cdc.after_images(routed, "topic"), "topic")
        .writeStream.format("parquet")
        .partitionBy("topic")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_cdc_kafka_stream(
    spark: SparkSession,
    source: DataFrame | str,
    servers: str,
    topic: str,
    checkpoint_path: str,
    database: str = "shopdb",
) -> StreamingQuery:
    """Publish to the Kafka order topic: value only, no key. Needs the connector."""
    stream = read_change_log_stream(spark, source) if isinstance(source, str) else source
    return (
        order_messages(stream, database)
        .select("value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


def start_subscription_stream(
    spark: SparkSession,
    source: DataFrame | str,
    output_path: str,
    checkpoint_path: str,
    database: str = "shopdb",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land the subscribed database's entries, one per ``seq``, with their row count."""
    stream = read_change_log_stream(spark, source) if isinstance(source, str) else source
    return (
        subscribe(stream, database)
        .select("seq", "db", "tbl", "entry_type", "event_type", "execute_ts", "n_rows")
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
