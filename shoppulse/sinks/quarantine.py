"""Quarantine of rejected messages, kept for inspection and replay.

Layout ``<quarantine>/kafka_partition=P/offset_block=K/batch_id=B/``: a batch
rewrites only its own partitions and looks up only the blocks of its own offsets.
Copies of one message are folded to the earliest, and messages that an earlier
batch already quarantined are skipped, so each bad message appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sinks.message_log import BLOCK_PARTITIONS, KEY, read_blocks, with_block
from shoppulse.sinks.storage import overwrite_partitions, read_table

QUARANTINE_TABLE = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("offset_block", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def fold_copies(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy(*KEY).agg(
        F.min("arrival_ts").alias("arrival_ts"),
        F.min_by("value", "arrival_ts").alias("value"),
        F.min_by("reason", "arrival_ts").alias("reason"),
    )


def quarantine_batch(spark: SparkSession, rejected: DataFrame, path: str, batch_id: int) -> None:
    earlier = read_blocks(spark, path, QUARANTINE_TABLE, rejected, batch_id).select(*KEY)
    fresh = fold_copies(rejected).join(earlier, KEY, "left_anti")
    overwrite_partitions(with_block(fresh, batch_id), path, BLOCK_PARTITIONS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_quarantine_batches(spark, path).select(*KEY, "arrival_ts", "value", "reason")


def read_quarantine_batches(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, all columns including ``batch_id``."""
    return read_table(spark, path, QUARANTINE_TABLE)
