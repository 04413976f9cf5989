"""Order lines, orders and users, arriving in any order, joined into sale detail.

All three inputs are streams, read by one query, so that no two micro-batches write the
detail table at once. Lines are kept in a line store (their join state), orders go
through the order table upsert of :mod:`.order_job`, and user versions are kept as they
come. After a micro-batch, the detail rows of the orders it touched are recomputed: those
with new lines or messages, and those of users with a new version. They are upserted by
line id into the detail table, partitioned by ``dt`` (the order's creation date).

The line store is laid out by block of order ids, and the order index gives the dates of
the orders, so only these parts of both tables are read. The upsert rewrites only the
``dt`` partitions that gain, lose or change rows (copy-on-write). Nothing is dropped for
lateness: a line waits in the store until its order arrives, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.orders import parse_orders
from shoppulse.operators.sales import sale_detail_join, user_dim_latest
from shoppulse.schemas import ORDER_DETAIL, SALE_DETAIL_COLUMNS, SKU_INFO, TOPIC, USER_INFO
from shoppulse.session import materialize
from shoppulse.sinks.device_days import batch_dates
from shoppulse.sinks.message_log import MESSAGE_LOG
from shoppulse.sinks.order_index import id_block, stored_versions
from shoppulse.sinks.order_table import index_path, message_log_path, read_order_versions, read_orders
from shoppulse.sinks.storage import first_batch, overwrite_partitions, read_folders, read_table
from shoppulse.sources.topics import stream_parquet
from shoppulse.streaming.order_job import process_order_batch

NEXT_BATCH = 2**62  # looks up what all batches stored
LINE_STORE = T.StructType(
    ORDER_DETAIL.fields + [T.StructField("order_block", T.LongType()), T.StructField("batch_id", T.LongType())]
)
USER_STORE = T.StructType(USER_INFO.fields + [T.StructField("batch_id", T.LongType())])


def detail_schema() -> T.StructType:
    """The stored detail table: sale-detail columns, ``dt`` last (partition)."""
    fields = {
        "order_detail_id": T.LongType(), "order_id": T.LongType(), "user_id": T.LongType(), "sku_id": T.LongType(),
        "user_gender": T.StringType(), "user_age": T.IntegerType(), "user_level": T.StringType(),
        "sku_price": T.DecimalType(18, 2), "order_price": T.DecimalType(18, 2), "sku_name": T.StringType(),
        "sku_tm_id": T.LongType(), "sku_num": T.LongType(), "province_id": T.StringType(), "dt": T.DateType(),
    }
    return T.StructType([T.StructField(name, fields[name]) for name in SALE_DETAIL_COLUMNS])


def read_sale_detail(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; a date whose lines all moved away holds only an empty
    marker row (no line id), which is left out here."""
    return read_table(spark, path, detail_schema()).where(F.col("order_detail_id").isNotNull())


def store_lines(path: str, batch: DataFrame, batch_id: int) -> None:
    """Keep the batch's lines (exact repeats folded)."""
    lines = batch.dropDuplicates(["id"]).withColumn("order_block", id_block(F.col("order_id").cast("string")))
    overwrite_partitions(lines.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["order_block", "batch_id"])


def refresh_sale_detail(
    spark: SparkSession,
    detail_path: str,
    lines_path: str,
    orders_path: str,
    users: DataFrame,
    skus: DataFrame,
    order_ids: DataFrame,
) -> None:
    """Recompute and upsert the detail rows of the orders in ``order_ids``."""
    keys = materialize(order_ids.select(F.col("id").alias("_key")).distinct())
    ids = keys.select(F.col("_key").alias("id"))
    blocks = keys.select(id_block(F.col("_key"))).distinct().collect()
    lines = (
        read_folders(spark, lines_path, LINE_STORE, [f"order_block={row[0]}" for row in blocks])
        .withColumn("_key", F.col("order_id").cast("string"))
        .join(keys, "_key", "left_semi")
        .drop("_key", "order_block", "batch_id")
    )
    order_dates = batch_dates(stored_versions(spark, index_path(orders_path), ids, NEXT_BATCH), "create_date")
    orders = read_orders(spark, orders_path, dates=order_dates).join(ids, "id", "left_semi")
    fresh = sale_detail_join(lines, orders, users, skus)
    stored = read_sale_detail(spark, detail_path)
    replaced = stored.withColumn("_key", F.col("order_id").cast("string")).join(keys, "_key", "left_semi")
    dates = sorted(set(batch_dates(fresh, "dt")) | set(batch_dates(replaced, "dt")))
    if not dates:
        return
    kept = stored.where(F.col("dt").isin(dates)).join(
        replaced.select("order_detail_id"), "order_detail_id", "left_anti"
    )
    # The rewrite replaces partitions this plan reads: materialise it first in
    # the shared checkpoint folder.
    rewritten = materialize(kept.unionByName(fresh))
    present = set(batch_dates(rewritten, "dt"))
    emptied = [(day,) for day in dates if day not in present]
    if emptied:
        # A date whose lines all moved to another date keeps one marker row, so
        # the partition overwrite replaces its old rows.
        markers = spark.createDataFrame(emptied, "dt date").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in detail_schema().fields if f.name != "dt"], "dt"
        )
        rewritten = rewritten.unionByName(markers)
    overwrite_partitions(rewritten, detail_path, ["dt"])


def start_sale_detail_stream(
    spark: SparkSession,
    lines: DataFrame | str,
    orders: DataFrame | str,
    users: DataFrame | str,
    skus_path: str,
    tables_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job. ``lines``, ``orders`` and ``users`` are landed paths or streaming DataFrames.

    Products are read from ``skus_path`` at each micro-batch. The detail table is
    ``<tables_path>/sale_detail``; the tables it is made from lie beside it.
    """
    schemas = {"line": ORDER_DETAIL, "message": TOPIC, "user": USER_INFO}
    inputs = None
    for kind, source in zip(schemas, (lines, orders, users), strict=True):
        stream = stream_parquet(spark, source, schemas[kind]) if isinstance(source, str) else source
        rows = stream.select(*[
            (F.struct(*[f.name for f in schema]) if name == kind else F.lit(None).cast(schema)).alias(name)
            for name, schema in schemas.items()
        ])
        inputs = rows if inputs is None else inputs.union(rows)
    names = ("sale_detail", "lines", "orders", "order_quarantine", "users")
    detail, line_store, order_table, quarantine, user_store = (f"{tables_path}/{name}" for name in names)
    stored = [read_table(spark, line_store, LINE_STORE), read_table(spark, user_store, USER_STORE)]
    stored += [read_order_versions(spark, order_table), read_table(spark, message_log_path(order_table), MESSAGE_LOG)]
    first = first_batch(spark, checkpoint_path, *stored)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch, number = batch.persist(), first + batch_id
        part = lambda kind: batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")
        store_lines(line_store, part("line"), number)
        process_order_batch(spark, part("message"), number, order_table, quarantine)
        versions = part("user").withColumn("batch_id", F.lit(number).cast("bigint"))
        overwrite_partitions(versions, user_store, ["batch_id"])
        of_users = read_sale_detail(spark, detail).join(part("user").select(F.col("id").alias("user_id")), "user_id", "left_semi")
        touched = (
            part("line").select(F.col("order_id").cast("string").alias("id"))
            .union(parse_orders(part("message")).select("id"))
            .union(of_users.select(F.col("order_id").cast("string")))
        )
        current = user_dim_latest(read_table(spark, user_store, USER_STORE).drop("batch_id"))
        skus = spark.read.schema(SKU_INFO).parquet(skus_path)
        refresh_sale_detail(spark, detail, line_store, order_table, current, skus, touched)
        batch.unpersist()

    return (
        inputs.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
