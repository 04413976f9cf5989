"""The latest state of every order, from the versions in the shop database's change log.

Layout ``<table>/id_block=K/batch_id=B/``: a micro-batch adds one row per order that it
changes, with the order's newest version and the number of versions in the batch. Readers
fold these rows to one per order. Log entries that an earlier batch took in are skipped, so
neither a late copy nor a new checkpoint counts a version twice. A batch that runs again
writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.schemas import ORDER_TAIL_FIELDS, ORDER_TEXT_FIELDS
from shoppulse.sinks.order_index import id_block
from shoppulse.sinks.storage import overwrite_partitions, read_table

PLACE = ["seq", "row_pos"]
STATE = [name for name in ORDER_TEXT_FIELDS + ORDER_TAIL_FIELDS if name != "id"]
STATE_COLUMNS = ["id", *STATE, "total_amount", "changed_at", "versions"]
ORDER_STATE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("row_pos", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in STATE]
    + [
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("versions", T.LongType()),
        T.StructField("id_block", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def entry_log_path(path: str) -> str:
    """Inside the table's folder; readers of the table skip names with an underscore."""
    return f"{path}/_entries"


def _newest(versions: DataFrame) -> DataFrame:
    """One row per order: its newest version, and the sum of ``versions``."""
    newest = F.max(F.struct(*PLACE, *STATE, "total_amount", "changed_at")).alias("_n")
    return versions.groupBy("id").agg(newest, F.sum("versions").alias("versions")).select("id", "_n.*", "versions")


def store_versions(path: str, versions: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's versions, none of which an earlier batch took in."""
    rows = _newest(versions.withColumn("versions", F.lit(1).cast("bigint"))).withColumn("id_block", id_block(F.col("id")))
    overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["id_block", "batch_id"])


def read_order_state(spark: SparkSession, path: str) -> DataFrame:
    """One row per order: the values of its newest version, when it came, and how many there were."""
    return _newest(read_table(spark, path, ORDER_STATE)).select(*STATE_COLUMNS)
