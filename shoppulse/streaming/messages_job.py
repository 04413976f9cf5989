"""Landed topic -> one row per message, redelivered copies dropped.

Messages are stored by ``(kafka_partition, offset_block)``: a micro-batch reads
back only the blocks its own offsets fall in to find copies of messages already
stored. A copy that arrived before the stored one is stored beside it, and readers
take the earliest, so the result does not depend on how the stream is cut. Each
batch writes its own ``batch_id`` partitions with dynamic overwrite, so a re-run
batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse.sinks.message_log import BLOCK_PARTITIONS, read_blocks, with_block
from shoppulse.sinks.storage import first_batch, overwrite_partitions, read_table
from shoppulse.sources.topics import MESSAGE_KEY, distinct_messages, read_topic_stream

MESSAGE_TABLE = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("offset_block", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return distinct_messages(read_table(spark, path, MESSAGE_TABLE)).select(*MESSAGE_KEY, "arrival_ts", "value")


def store_new_messages(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> None:
    messages = distinct_messages(batch).persist()
    stored = read_blocks(spark, path, MESSAGE_TABLE, messages, batch_id)
    earliest = stored.groupBy(*MESSAGE_KEY).agg(F.min("arrival_ts").alias("stored_ts"))
    fresh = messages.join(earliest, MESSAGE_KEY, "left").where("stored_ts IS NULL OR arrival_ts < stored_ts")
    overwrite_partitions(with_block(fresh.drop("stored_ts"), batch_id), path, BLOCK_PARTITIONS)
    messages.unpersist()


def start_message_stream(
    spark: SparkSession, source: DataFrame | str, table_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source
    first = first_batch(spark, checkpoint_path, read_table(spark, table_path, MESSAGE_TABLE))
    return (
        stream.writeStream.foreachBatch(lambda batch, n: store_new_messages(spark, table_path, batch, first + n))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
