"""Small hand-made inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from shoppulse.schemas import CHANGE_ENTRY, TOPIC
from shoppulse.streaming.order_job import process_order_batch

UTC = dt.timezone.utc
BASE_ARRIVAL = dt.datetime(2024, 1, 3, 0, 0, 0, tzinfo=UTC)


def arrival(batch: int, second: float = 0.0) -> dt.datetime:
    """An arrival instant inside 3-second window number ``batch`` (from a base)."""
    return BASE_ARRIVAL + dt.timedelta(seconds=3 * batch + second)


def startup(mid, uid, ts, **extra) -> str:
    body = {"mid": mid, "uid": uid, "appid": "shop", "area": "a1", "os": "ios", "ch": "web", "type": "startup",
            "vs": "1.0", "ts": ts}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not None})


def topic(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Landed topic rows: (partition, offset, arrival datetime, value)."""
    return spark.createDataFrame(rows, TOPIC)


# The dedup fixture: batch, mid, uid, ts (UTC Jan 1/2 2024).
DEDUP_ROWS = [
    (0, "m1", "u1", 1704105000000),
    (0, "m1", "u1", 1704100500000),
    (0, "m2", "u2", 1704153599999),
    (1, "m1", "u1", 1704096000000),
    (1, "m2", "u2", 1704153600000),
    (1, "m3", "u4", 1704186000000),
    (1, "m3", "u3", 1704186000000),
    (2, "m1", "u1", 1704187800000),
    (2, "m4", "u1", 1704102300000),
]


def dedup_topic(spark: SparkSession, batches: set[int] | None = None) -> DataFrame:
    rows = []
    for offset, (batch, mid, uid, ts) in enumerate(DEDUP_ROWS):
        if batches is None or batch in batches:
            rows.append((0, offset, arrival(batch, 0.5), startup(mid, uid, ts)))
    return topic(spark, rows)


def order_message(order_id, amount, create_time, **extra) -> str:
    body = {"id": order_id, "province_id": "1", "user_id": "7", "order_status": "1001",
            "total_amount": amount, "create_time": create_time}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not None})


def after(**columns) -> list[dict]:
    return [{"name": k, "value": v} for k, v in columns.items()]


def change_entries(spark: SparkSession) -> DataFrame:
    """The change-log fixture: 4 order messages for database 'shop'."""
    ts = dt.datetime(2024, 1, 1, 9, 0, tzinfo=UTC)

    def order_row(i, amount, created):
        return {"after": after(id=str(i), total_amount=amount, create_time=created)}

    rows = [
        (1, "shop", "", "TRANSACTIONBEGIN", None, ts, []),
        (2, "shop", "order_info", "ROWDATA", "INSERT", ts,
         [order_row(1, "100.50", "2024-01-01 09:05:00"), order_row(2, "20.25", "2024-01-01 09:59:59")]),
        (3, "shop", "order_info", "ROWDATA", "UPDATE", ts, [order_row(1, "999.00", "2024-01-01 09:05:00")]),
        (4, "shop", "user_info", "ROWDATA", "INSERT", ts, [order_row(7, "1.00", "2024-01-01 10:00:00")]),
        (5, "shop", "order_info", "ROWDATA", "INSERT", ts, [order_row(3, "7.00", "2024-01-02 00:00:00")]),
        (6, "shop", "order_info", "ROWDATA", "DELETE", ts, [{"after": []}]),
        (7, "shop", "order_info", "ROWDATA", "INSERT", ts, [order_row(3, "7.00", "2024-01-02 00:00:00")]),
        (8, "other", "order_info", "ROWDATA", "INSERT", ts, [order_row(9, "50.00", "2024-01-01 11:00:00")]),
    ]
    return spark.createDataFrame(rows, CHANGE_ENTRY)


def store_order_batch(spark: SparkSession, rows: list[tuple], batch_id: int, table: str) -> None:
    """Run one micro-batch of landed order rows into the order table."""
    process_order_batch(spark, topic(spark, rows), batch_id, table, f"{table}-quarantine")
