"""Declared schemas of the landed inputs and the stored tables.

Streams and batch reads always pass a schema: nothing is inferred from data,
and partition values such as the hour '09' are never re-typed by discovery.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A landed topic: one row per landed copy of a message.
TOPIC = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AFTER_IMAGE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)

# The database change log, one row per log entry.
CHANGE_ENTRY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("db", T.StringType()),
        T.StructField("tbl", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("execute_ts", T.TimestampType()),
        T.StructField("rows", T.ArrayType(T.StructType([T.StructField("after", AFTER_IMAGE)]))),
    ]
)

ORDER_DETAIL = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("img_url", T.StringType()),
        T.StructField("order_price", T.DecimalType(18, 2)),
        T.StructField("sku_num", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login_name", T.StringType()),
        T.StructField("nick_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("phone_num", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("user_level", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("operate_time", T.TimestampType()),
    ]
)

SKU_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("spu_id", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("sku_name", T.StringType()),
        T.StructField("sku_desc", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("tm_id", T.LongType()),
        T.StructField("category3_id", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
    ]
)

BASE_PROVINCE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("iso_code", T.StringType()),
    ]
)

# Start-up record fields, in the order of the record.
STARTUP_TEXT_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
# Fields that break ties between records of one device-day with equal ts.
STARTUP_TIE_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "vs"]
# Columns of the device-day table.
DEVICE_DAY_COLUMNS = STARTUP_TEXT_FIELDS + ["ts", "log_date", "log_hour"]

# Text members of an order message, in record order (total_amount is numeric).
ORDER_TEXT_FIELDS = [
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
]
ORDER_TAIL_FIELDS = [
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
]
# Columns of the stored order table.
ORDER_COLUMNS = ORDER_TEXT_FIELDS + ["total_amount"] + ORDER_TAIL_FIELDS + ["create_date", "create_hour"]

SALE_DETAIL_COLUMNS = [
    "order_detail_id",
    "order_id",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "order_price",
    "sku_name",
    "sku_tm_id",
    "sku_num",
    "province_id",
    "dt",
]
