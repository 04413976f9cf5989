"""The order table: one current row per order id, partitioned by create_date.

Layout ``<table>/create_date=D/batch_id=B/``. A micro-batch appends, into its
own ``batch_id`` partitions, the versions that are newer than what is stored,
so the table is merge-on-read:

- a reader of date D keeps, per id, the newest version stored under D;
- when an order's newest version moves to another creation date, the writer
  also puts a tombstone (``deleted = true``) carrying the new version's order
  under the old date, so reading one date never needs the others;
- compaction (:mod:`shoppulse.plans.compaction`) rewrites a date to one row per
  id and drops tombstones.

A version is newer when its (arrival_ts, kafka_partition, kafka_offset) is
greater. A message that the table took in before is a redelivered copy and is
ignored, also when its version was superseded: :func:`message_log_path` names the
log of such messages. Writing a batch again recomputes against
batches before it only, so it rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.schemas import ORDER_COLUMNS, ORDER_TAIL_FIELDS, ORDER_TEXT_FIELDS
from shoppulse.sinks.order_index import VERSION, add_versions, build_index, stored_versions
from shoppulse.sinks.storage import exists, overwrite_partitions, read_table

ORDER_TABLE = T.StructType(
    [T.StructField(name, T.StringType()) for name in ORDER_TEXT_FIELDS]
    + [T.StructField("total_amount", T.DecimalType(18, 2))]
    + [T.StructField(name, T.StringType()) for name in ORDER_TAIL_FIELDS]
    + [
        T.StructField("create_hour", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("create_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
DATA_COLUMNS = [f.name for f in ORDER_TABLE.fields if f.name not in ("create_date", "batch_id")]


def message_log_path(path: str) -> str:
    """Inside the table's folder; readers of the table skip names with an underscore."""
    return f"{path}/_messages"


def index_path(path: str) -> str:
    return f"{path}/_current"


def read_order_versions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ORDER_TABLE)


def resolve_current(versions: DataFrame) -> DataFrame:
    """Newest version per (create_date, id), without tombstoned ids."""
    payload = [c for c in versions.columns if c not in VERSION + ["id", "create_date", "batch_id"]]
    newest = versions.groupBy("create_date", "id").agg(
        F.max(F.struct(*VERSION, *payload)).alias("_n")
    )
    return newest.select("create_date", "id", "_n.*").where(~F.col("deleted"))


def read_orders(spark: SparkSession, path: str, date=None, dates: list | None = None) -> DataFrame:
    """Current orders, optionally of one creation date or a list of dates.

    A date filter prunes the scan to those dates' folders; tombstones make a
    single date's rows complete without reading the others.
    """
    versions = read_order_versions(spark, path)
    if date is not None:
        versions = versions.where(F.col("create_date") == F.lit(date).cast("date"))
    if dates is not None:
        versions = versions.where(F.col("create_date").isin(dates))
    return resolve_current(versions).select(*ORDER_COLUMNS)


def upsert_orders(spark: SparkSession, path: str, batch_versions: DataFrame, batch_id: int) -> DataFrame:
    """Store the batch's newest version per id where it beats the stored one.

    ``batch_versions`` holds one row per id: order columns plus the version
    columns. Returns the winning versions. Stored ones are looked up in the table's
    index (:mod:`shoppulse.sinks.order_index`), by blocks of ids.
    """
    index = index_path(path)
    if exists(spark, path) and not exists(spark, index):
        build_index(index, read_order_versions(spark, path).where(F.col("batch_id") < batch_id))
    live = stored_versions(spark, index, batch_versions, batch_id).select(
        "id", F.col("create_date").alias("old_date"), F.struct(*VERSION).alias("old_version")
    )
    copy = F.lit(True)
    for name in ("kafka_partition", "kafka_offset"):
        copy = copy & (F.col(name) == F.col("old_version")[name])
    newer = ~copy & (F.struct(*VERSION) > F.col("old_version"))
    winners = batch_versions.join(live, "id", "left").where(F.col("old_version").isNull() | newer).persist()
    rows = winners.select(*[c for c in DATA_COLUMNS if c != "deleted"], "create_date").withColumn(
        "deleted", F.lit(False)
    )
    tombstones = winners.where(
        F.col("old_date").isNotNull() & (F.col("old_date") != F.col("create_date"))
    ).select(
        *[c for c in DATA_COLUMNS if c != "deleted"],
        F.col("old_date").alias("create_date"),
    ).withColumn("deleted", F.lit(True))
    out = rows.unionByName(tombstones).select(
        *DATA_COLUMNS, "create_date", F.lit(batch_id).cast("bigint").alias("batch_id")
    )
    overwrite_partitions(out, path, ["create_date", "batch_id"])
    add_versions(index, winners, batch_id)
    return winners
