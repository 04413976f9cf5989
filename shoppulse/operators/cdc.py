"""Change log -> new-order JSON messages.

The chain keeps row-change entries, routes inserts into the order table to the
order topic, flattens each entry into one record per inserted row (after-image
only) and renders each row as a flat JSON object. Every step is a stateless
projection or filter, so it runs the same on a batch and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions import json_fields as J
from shoppulse.functions.timeparts import utc_date_of
from shoppulse.schemas import ORDER_TAIL_FIELDS, ORDER_TEXT_FIELDS

ROW_DATA = "ROWDATA"
ORDER_TABLE = "order_info"
INSERT = "INSERT"
ORDER_TOPIC = "order"
# Table and event of the rows that each shop topic carries.
SHOP_TOPICS = {
    (ORDER_TABLE, INSERT): ORDER_TOPIC,
    ("order_detail", INSERT): "order_detail",
    ("user_info", INSERT): "user",
    ("user_info", "UPDATE"): "user",
}


def filter_row_data(entries: DataFrame) -> DataFrame:
    """Entries whose type is exactly ROWDATA; transaction markers are skipped."""
    return entries.where(F.col("entry_type") == F.lit(ROW_DATA))


def route_inserts(entries: DataFrame, table: str = ORDER_TABLE, topic: str = ORDER_TOPIC) -> DataFrame:
    """INSERTs into ``table`` (exact, case-sensitive), tagged with their topic."""
    return entries.where((F.col("tbl") == F.lit(table)) & (F.col("event_type") == F.lit(INSERT))).withColumn(
        "topic", F.lit(topic)
    )


def route_to_topics(entries: DataFrame) -> DataFrame:
    """Entries that a shop topic carries, tagged with it: new orders, new order lines, and
    every version of a user. Tables and events are compared exactly."""
    topic = F.lit(None).cast("string")
    for (table, event), name in SHOP_TOPICS.items():
        topic = F.when((F.col("tbl") == table) & (F.col("event_type") == event), name).otherwise(topic)
    return entries.withColumn("topic", topic).where(F.col("topic").isNotNull())


def after_images(entries: DataFrame, *also: str) -> DataFrame:
    """One record per element of ``rows``: its 0-based position and after-image, and the columns ``also``."""
    return entries.select(
        "seq", *also, F.posexplode("rows").alias("row_pos", "row")
    ).select("seq", *also, F.col("row_pos").cast("int").alias("row_pos"), F.col("row.after").alias("after"))


def _last_per_name(after: Column) -> Column:
    """The pairs of ``after`` whose name does not occur again later (last wins)."""

    def kept(pair: Column, i: Column) -> Column:
        later = F.slice(after, i + 2, F.size(after))
        return pair["name"].isNotNull() & ~F.exists(later, lambda other: other["name"] == pair["name"])

    return F.filter(after, kept)


def rows_to_json(images: DataFrame, *also: str) -> DataFrame:
    """Each after-image as one JSON object of name -> value (NULL -> null)."""
    as_map = F.map_from_entries(_last_per_name(F.col("after")))
    return images.select("seq", "row_pos", *also, F.to_json(as_map).alias("value"))


def order_versions(entries: DataFrame) -> DataFrame:
    """Every version of an order: one record per row of an order INSERT or UPDATE.

    It holds the entry's ``seq`` and the row's position, ``changed_at`` and the
    after-image's values by exact name. ``id`` may be missing or empty.
    """
    changes = filter_row_data(entries).where((F.col("tbl") == ORDER_TABLE) & F.col("event_type").isin(INSERT, "UPDATE"))
    versions = changes.select("seq", F.col("execute_ts").alias("changed_at"), F.posexplode("rows").alias("row_pos", "row"))
    named = versions.withColumn("values", F.map_from_entries(_last_per_name(F.col("row.after"))))
    value = lambda name: F.col("values")[name]
    return named.select(
        "seq", "row_pos", "changed_at", *[value(name).alias(name) for name in ORDER_TEXT_FIELDS + ORDER_TAIL_FIELDS],
        J.variant_decimal(value("total_amount").cast("variant")).alias("total_amount"),
    )


def has_id() -> Column:
    return F.coalesce(F.col("id") != "", F.lit(False))


def status_moves(versions: DataFrame) -> DataFrame:
    """How often orders move from one status to another, and how long they stayed before.

    Versions of an order that leave its status as it was are no moves. Both windows
    share one sort of an order's few versions.
    """
    in_order = Window.partitionBy("id").orderBy("seq", "row_pos")
    status, before = F.col("order_status"), F.lag("order_status").over(in_order)
    first = F.row_number().over(in_order) == 1
    held = (
        versions.where(has_id()).select("id", "seq", "row_pos", "changed_at", status, before.alias("from_status"), first.alias("first"))
        .where(F.col("first") | ~status.eqNullSafe(F.col("from_status")))
        .withColumn("since", F.lag("changed_at").over(in_order))
    )
    stay = (F.unix_micros("changed_at") - F.unix_micros("since")) / 1e6
    return held.where(~F.col("first")).groupBy("from_status", F.col("order_status").alias("to_status")).agg(
        F.count("*").alias("moves"), F.avg(stay).alias("avg_seconds"), F.max(stay).alias("max_seconds")
    )


def order_updates(entries: DataFrame) -> DataFrame:
    """Entries and changed rows per date and kind, of updates and deletes of orders."""
    changes = entries.where((F.col("tbl") == ORDER_TABLE) & F.col("event_type").isin("UPDATE", "DELETE"))
    return changes.groupBy(utc_date_of(F.col("execute_ts")).alias("change_date"), "event_type").agg(
        F.count("*").alias("entries"), F.sum("n_rows").alias("changed_rows")
    )
