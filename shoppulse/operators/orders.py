"""New-order messages -> typed order records; latest version per order.

A message is valid when its value is a JSON object, ``id`` is a non-empty JSON
string and ``create_time`` is a string 'yyyy-MM-dd HH:mm:ss' naming a real
date and time. ``total_amount`` may be a JSON number or a numeric string and
becomes DECIMAL(18,2), rounded half up; anything else becomes NULL without
rejecting the order. ``create_date`` and ``create_hour`` are split from the
wall-clock text as written, with no zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import json_fields as J
from shoppulse.schemas import ORDER_COLUMNS, ORDER_TAIL_FIELDS, ORDER_TEXT_FIELDS

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts"]
PARSED_COLUMNS = MESSAGE_COLUMNS + ORDER_COLUMNS
REJECT_COLUMNS = MESSAGE_COLUMNS + ["value", "reason"]
WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def split_date_hour(create_time: Column) -> tuple[Column, Column]:
    """(date before the first space, hour between that space and the next colon)."""
    date_text = F.substring_index(create_time, " ", 1)
    hour_text = F.substring_index(F.substring_index(create_time, ":", 1), " ", -1)
    return F.try_to_date(date_text, "yyyy-MM-dd"), hour_text


def is_wall_clock(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with a real calendar date and time of day."""
    return text.rlike(WALL_CLOCK) & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()


def classify_orders(messages: DataFrame) -> DataFrame:
    """Every message with typed fields and ``reason`` (NULL when valid).

    Reasons, first that applies: 'malformed', 'no_id', 'bad_create_time'.
    """
    text_fields = [f for f in ORDER_TEXT_FIELDS + ORDER_TAIL_FIELDS if f not in ("id", "create_time")]
    parsed = J.with_members(messages, "value", text_fields, ["id", "create_time", "total_amount"])
    id_text = J.variant_text(F.col("id"))
    time_text = J.variant_text(F.col("create_time"))
    id_ok = F.coalesce((J.kind(F.col("id")) == F.lit("STRING")) & (id_text != F.lit("")), F.lit(False))
    time_ok = F.coalesce(
        (J.kind(F.col("create_time")) == F.lit("STRING")) & is_wall_clock(time_text), F.lit(False)
    )

    def field(name: str) -> Column:
        if name == "id":
            return id_text.alias("id")
        if name == "create_time":
            return time_text.alias("create_time")
        return F.col(name)

    typed = parsed.select(
        *MESSAGE_COLUMNS,
        "value",
        *[field(name) for name in ORDER_TEXT_FIELDS],
        J.variant_decimal(F.col("total_amount")).alias("total_amount"),
        *[field(name) for name in ORDER_TAIL_FIELDS],
        F.when(~J.is_object(F.col("value")), F.lit("malformed"))
        .when(~id_ok, F.lit("no_id"))
        .when(~time_ok, F.lit("bad_create_time"))
        .alias("reason"),
    )
    create_date, create_hour = split_date_hour(F.col("create_time"))
    return J.computed_once(typed.withColumn("create_date", create_date).withColumn("create_hour", create_hour))


def valid_orders(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_orders(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_orders(messages: DataFrame) -> DataFrame:
    return valid_orders(classify_orders(messages))


def reject_orders(messages: DataFrame) -> DataFrame:
    return rejected_orders(classify_orders(messages))


def latest_versions(records: DataFrame) -> DataFrame:
    """The latest message per order id, with its (arrival_ts, partition, offset).

    ``records`` are valid parsed rows of landed copies. Copies of a message are
    folded to its earliest arrival first; then the greatest (arrival,
    partition, offset) wins. Both steps group on keys that start with ``id``,
    so one hash exchange on ``id`` serves both.
    """
    by_id = records.repartition("id")
    payload = [c for c in ORDER_COLUMNS if c != "id"]
    messages = by_id.groupBy("id", "kafka_partition", "kafka_offset").agg(
        F.min(F.struct("arrival_ts", *payload)).alias("_m")
    )
    newest = messages.groupBy("id").agg(
        F.max(
            F.struct(
                F.col("_m.arrival_ts").alias("arrival_ts"),
                "kafka_partition",
                "kafka_offset",
                *[F.col(f"_m.{c}").alias(c) for c in payload],
            )
        ).alias("_n")
    )
    return newest.select("id", "_n.*").select(*ORDER_COLUMNS, *MESSAGE_COLUMNS)


def latest_orders(records: DataFrame) -> DataFrame:
    """One row per order id: the parsed fields of its latest message."""
    return latest_versions(records).select(*ORDER_COLUMNS)
