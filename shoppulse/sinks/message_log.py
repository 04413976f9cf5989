"""Which messages a table has taken in, so that a late copy changes nothing.

Offsets grow within a Kafka partition, so message keys are kept by block of
offsets. A micro-batch opens only the blocks that its own offsets fall in.

Layout ``<log>/kafka_partition=P/offset_block=K/batch_id=B/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sinks.storage import exists, overwrite_partitions, read_folders

KEY = ["kafka_partition", "kafka_offset"]
BLOCK_PARTITIONS = ["kafka_partition", "offset_block", "batch_id"]
OFFSET_BLOCK = 1_000_000

MESSAGE_LOG = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("offset_block", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def with_block(messages: DataFrame, batch_id: int) -> DataFrame:
    """``messages`` with the columns that their folder is named by."""
    block = F.floor(F.col("kafka_offset") / F.lit(OFFSET_BLOCK)).cast("bigint")
    return messages.withColumn("offset_block", block).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def read_blocks(spark: SparkSession, path: str, schema: T.StructType, messages: DataFrame, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` stored in the blocks that ``messages`` fall in."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    blocks = with_block(messages, batch_id).select("kafka_partition", "offset_block").distinct().collect()
    folders = [f"kafka_partition={partition}/offset_block={block}" for partition, block in blocks]
    return read_folders(spark, path, schema, folders).where(F.col("batch_id") < F.lit(batch_id))


def new_messages(spark: SparkSession, path: str, messages: DataFrame, batch_id: int) -> DataFrame:
    """``messages`` without those that an earlier batch took in."""
    known = read_blocks(spark, path, MESSAGE_LOG, messages, batch_id).select(*KEY)
    return messages.join(known, KEY, "left_anti")


def log_messages(path: str, messages: DataFrame, batch_id: int) -> None:
    """Note the batch's messages; call it once their rows are stored."""
    keys = with_block(messages.select(*KEY).distinct(), batch_id)
    overwrite_partitions(keys, path, BLOCK_PARTITIONS)
