"""Change-log forwarding on the hand-made change log."""

from __future__ import annotations

import datetime as dt
import json

from shoppulse.operators import cdc, metrics
from shoppulse.operators.orders import latest_orders, parse_orders
from shoppulse.schemas import CHANGE_ENTRY
from shoppulse.sources.change_log import subscribe
from shoppulse.streaming.cdc_job import order_messages
from tests.fixtures import arrival, change_entries


def test_change_log_to_gmv(spark):
    messages = order_messages(change_entries(spark), "shop").orderBy("seq", "row_pos").collect()
    assert [(m.seq, m.row_pos) for m in messages] == [(2, 0), (2, 1), (5, 0), (7, 0)]
    landed = spark.createDataFrame(
        [(0, i, arrival(i), m.value) for i, m in enumerate(messages)],
        "kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string",
    )
    orders = latest_orders(parse_orders(landed))
    assert orders.count() == 3
    gmv = {r.create_date: r.gmv for r in metrics.gmv_total(orders).collect()}
    assert gmv == {dt.date(2024, 1, 1): 120.75, dt.date(2024, 1, 2): 7.0}
    hours = {(r.create_date, r.create_hour) for r in metrics.gmv_hourly(orders).collect()}
    assert hours == {(dt.date(2024, 1, 1), "09"), (dt.date(2024, 1, 2), "00")}


def test_repeated_entries_count_once(spark):
    entries = change_entries(spark)
    doubled = entries.unionByName(entries)
    assert subscribe(doubled, "shop").count() == 7
    assert order_messages(doubled, "shop").count() == 4


def test_rows_to_json_last_pair_wins_and_nulls_stay(spark):
    # Made-up after-images: a repeated name, a NULL value, an empty string, non-ASCII text.
    after = [("id", "1"), ("note", None), ("id", "2"), ("empty", ""), ("name", "Südhafen 门口")]
    images = spark.createDataFrame(
        [(1, 0, [{"name": n, "value": v} for n, v in after])],
        "seq bigint, row_pos int, after array<struct<name:string,value:string>>",
    )
    value = cdc.rows_to_json(images).collect()[0].value
    assert json.loads(value) == {"id": "2", "note": None, "empty": "", "name": "Südhafen 门口"}


def test_routing_is_case_sensitive(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "shop", "ORDER_INFO", "ROWDATA", "INSERT", ts, [{"after": [{"name": "id", "value": "1"}]}]),
        (2, "shop", "order_info", "rowdata", "INSERT", ts, [{"after": [{"name": "id", "value": "2"}]}]),
        (3, "shop", "order_info", "ROWDATA", "QUERY", ts, []),
    ]
    entries = subscribe(spark.createDataFrame(rows, CHANGE_ENTRY), "shop")
    assert cdc.filter_row_data(entries).count() == 2
    assert cdc.route_inserts(cdc.filter_row_data(entries)).count() == 0
