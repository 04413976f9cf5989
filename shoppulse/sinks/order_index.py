"""Where each order's current version lies, so that a micro-batch need not read the order table.

Order ids grow with time, so the index is kept by block of ids, and a micro-batch opens
only the blocks that its own orders fall in. Ids that are not numbers share a fixed
number of blocks.

Layout ``<index>/id_block=K/batch_id=B/``: each micro-batch adds the versions that it
stored, and the newest one of an id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sinks.storage import COMPACTED_BATCH, exists, overwrite_partitions, read_folders

VERSION = ["arrival_ts", "kafka_partition", "kafka_offset"]
BLOCK_IDS, TEXT_BLOCKS = 1_000_000, 64

ORDER_INDEX = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("create_date", T.DateType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("id_block", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
INDEX_COLUMNS = [f.name for f in ORDER_INDEX.fields if f.name not in ("id_block", "batch_id")]


def id_block(order_id: Column) -> Column:
    number = F.when(order_id.rlike(r"^[0-9]{1,18}\z"), order_id.try_cast("bigint"))
    return F.coalesce(F.floor(number / BLOCK_IDS), -1 - F.pmod(F.xxhash64(order_id), F.lit(TEXT_BLOCKS))).cast("bigint")


def newest(entries: DataFrame) -> DataFrame:
    """The newest entry of each id."""
    rest = [c for c in INDEX_COLUMNS if c != "id"]
    order = F.struct(*VERSION, *[c for c in rest if c not in VERSION])
    return entries.groupBy("id_block", "id").agg(F.max(order).alias("_n")).select("id", "_n.*", "id_block")


def add_versions(path: str, versions: DataFrame, batch_id: int) -> None:
    rows = versions.select(*INDEX_COLUMNS, id_block(F.col("id")).alias("id_block"))
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    overwrite_partitions(rows, path, ["id_block", "batch_id"])


def build_index(path: str, versions: DataFrame) -> None:
    """Index the ``versions`` of an order table that was written without an index."""
    kept = versions.where(~F.col("deleted")).withColumn("id_block", id_block(F.col("id")))
    add_versions(path, newest(kept), COMPACTED_BATCH)


def stored_versions(spark: SparkSession, path: str, ids: DataFrame, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` stored last for each of ``ids``."""
    if not exists(spark, path):
        return spark.createDataFrame([], ORDER_INDEX)
    blocks = ids.select(id_block(F.col("id"))).distinct().collect()
    entries = read_folders(spark, path, ORDER_INDEX, [f"id_block={row[0]}" for row in blocks])
    return newest(entries.where(F.col("batch_id") < batch_id).join(ids.select("id"), "id", "left_semi"))

