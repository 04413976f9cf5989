"""Lines, orders and users reach the sale detail in any order.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoppulse.schemas import ORDER_DETAIL, SKU_INFO, USER_INFO
from shoppulse.sinks.device_days import read_device_days
from shoppulse.sinks.first_days import first_seen_on
from shoppulse.streaming.__main__ import main, topic_source
from shoppulse.streaming.sale_detail_job import read_sale_detail, start_sale_detail_stream
from tests.fixtures import arrival, dedup_topic, order_message, topic

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def rows_of(spark, schema, *values: dict):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)


def line(number: int, order: int) -> dict:
    return {"id": number, "order_id": order, "sku_id": 1, "sku_name": "Widget", "order_price": Decimal("2.00"), "sku_num": 1}


def test_a_new_line_order_or_user_version_updates_the_detail(spark, scratch_dir):
    folders = [f"{scratch_dir}/{name}" for name in ("lines", "orders", "users")]
    rows_of(spark, SKU_INFO, {"id": 1, "price": Decimal("3.00"), "tm_id": 4}).write.parquet(f"{scratch_dir}/skus")

    def land(lines=(), orders=(), users=()) -> dict:
        frames = rows_of(spark, ORDER_DETAIL, *lines), topic(spark, list(orders)), rows_of(spark, USER_INFO, *users)
        for frame, folder in zip(frames, folders, strict=True):
            frame.coalesce(1).write.mode("append").parquet(folder)
        start_sale_detail_stream(
            spark, *folders, f"{scratch_dir}/skus", f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint"
        ).awaitTermination()
        stored = read_sale_detail(spark, f"{scratch_dir}/tables/sale_detail").collect()
        return {r.order_detail_id: (r.order_id, r.user_level, str(r.dt)) for r in stored}

    user = {"id": 7, "user_level": "1", "create_time": NOW}
    assert land(lines=[line(1, 5), line(2, 6)], users=[user]) == {}
    first = (0, 0, arrival(0), order_message("5", "1.00", "2024-01-01 09:00:00"))
    assert land(orders=[first]) == {1: (5, "1", "2024-01-01")}
    assert land(users=[{**user, "user_level": "2", "operate_time": NOW}]) == {1: (5, "2", "2024-01-01")}
    moved = (0, 1, arrival(1), order_message("5", "1.00", "2024-01-02 09:00:00"))
    assert land(lines=[line(3, 5)], orders=[moved]) == {1: (5, "2", "2024-01-02"), 3: (5, "2", "2024-01-02")}


def test_jobs_start_from_the_command_line(spark, scratch_dir):
    dedup_topic(spark).write.parquet(f"{scratch_dir}/landed")
    main(["devices", "--from", f"{scratch_dir}/landed", "--tables", scratch_dir, "--checkpoint", f"{scratch_dir}/c"])
    assert read_device_days(spark, f"{scratch_dir}/device_days").count() == 6
    assert {r.mid for r in first_seen_on(spark, f"{scratch_dir}/first_days", "2024-01-02").collect()} == {"m3"}


def test_kafka_sources_name_servers_and_topic(spark):
    assert topic_source(spark, "/landed") == "/landed"
    with pytest.raises(ValueError):
        topic_source(spark, "kafka://host:9092")
