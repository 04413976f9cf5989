"""Sale search and its charts on hand-made sale-detail rows (all made up)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import sales
from shoppulse.schemas import SALE_DETAIL_COLUMNS

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
ROWS = [
    (1, "M", 19, "red widget", "1", 2, D1),
    (2, "M", 19, "blue bolt", "1", 1, D1),
    (3, "F", 20, "Blue Widget", "1", 2, D1),
    (4, "F", 30, "red widget", "2", 5, D1),
    (5, "M", 31, "small widget", "2", 1, D1),
    (6, "M", 31, "red widget", "2", 1, D2),
]


@pytest.fixture()
def detail(spark):
    data = [
        (i, 100 + i, 7, 10 + i, g, age, "1", Decimal("1.00"), Decimal("1.00"), name, 3, num, prov, day)
        for i, g, age, name, prov, num, day in ROWS
    ]
    schema = (
        "order_detail_id bigint, order_id bigint, user_id bigint, sku_id bigint, user_gender string, user_age int, "
        "user_level string, sku_price decimal(18,2), order_price decimal(18,2), sku_name string, sku_tm_id bigint, "
        "sku_num bigint, province_id string, dt date"
    )
    return spark.createDataFrame(data, schema)


def test_search_charts_and_page(spark, detail):
    matches = sales.search(detail, "2024-01-01", "  WIDGET ")
    assert sorted(r.order_detail_id for r in matches.collect()) == [1, 3, 4, 5]
    assert {r.band: r.n for r in sales.age_bands(matches).collect()} == {"under_20": 1, "20_30": 2, "over_30": 1}
    assert {r.gender: r.n for r in sales.genders(matches).collect()} == {"male": 2, "female": 2}
    shares = {(r.facet, r.grp): r.pct for r in sales.share_of_total(sales.age_bands(matches), sales.genders(matches)).collect()}
    assert shares == {("age", "under_20"): 25.0, ("age", "20_30"): 50.0, ("age", "over_30"): 25.0,
                      ("gender", "male"): 50.0, ("gender", "female"): 50.0}
    assert [r.order_detail_id for r in sales.page(matches, 2, 5).collect()] == [4, 5]
    assert sales.search(detail, "2024-01-01", "").count() == 5
    assert sales.search(detail, "2024-01-01", "red widget").count() == 2


def test_pages_cover_every_match_once(spark, detail):
    matches = sales.search(detail, "2024-01-01", "")
    seen = []
    for offset in range(0, 10, 5):
        seen += [r.order_detail_id for r in sales.page(matches, offset, 5).collect()]
    assert seen == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        sales.page(matches, 0, 4)


def test_pages_by_last_line_equal_pages_by_offset(spark, detail):
    matches = sales.search(detail, "2024-01-01", "")
    first = sales.page(matches, 0, 5).collect()
    assert sales.next_page(matches, first[-1].order_detail_id, 5).collect() == sales.page(matches, 5, 5).collect()
    assert [r.order_detail_id for r in sales.next_page(matches, 2, 5).collect()] == [3, 4, 5]


def test_empty_search_shares_are_null(spark, detail):
    matches = sales.search(detail, "2024-01-05", "widget")
    assert sales.match_total(matches).collect()[0].total == 0
    shares = sales.share_of_total(sales.age_bands(matches), sales.genders(matches)).collect()
    assert len(shares) == 5 and all(r.pct is None and r.n == 0 for r in shares)


def test_share_rounds_half_up(spark):
    bands = spark.createDataFrame([("a", 1), ("b", 7)], "band string, n bigint")
    genders = spark.createDataFrame([("male", 1), ("female", 2)], "gender string, n bigint")
    pct = {r.grp: r.pct for r in sales.share_of_total(bands, genders).collect()}
    assert pct == {"a": 12.5, "b": 87.5, "male": 33.33, "female": 66.67}


def test_province_units_and_top_products(spark, detail):
    provinces = spark.createDataFrame([(1, " North "), (2, "South"), (3, "East")], "id bigint, name string")
    units = {r.province_id: (r.name, r.units, r.band) for r in sales.units_by_province(detail, provinces, 2).collect()}
    assert units == {1: ("North", 5, 2), 2: ("South", 7, 3), 3: ("East", 0, 0)}
    top = sales.top_products(detail, 2).where("province_id = '2'").orderBy("rank").collect()
    assert [(r.rank, r.sku_id, r.units) for r in top] == [(1, 14, 5), (2, 15, 1)]


def test_search_response_json(spark, detail):
    matches = sales.search(detail, "2024-01-01", "widget")
    row = sales.search_response(
        sales.match_total(matches), sales.age_bands(matches), sales.genders(matches), sales.page(matches, 0, 5)
    ).collect()[0]
    assert row.total == 4
    stat = json.loads(row.stat)
    assert [o["name"] for o in stat[0]["options"]] == ["under_20", "20_30", "over_30"]
    assert [o["value"] for o in stat[1]["options"]] == [2, 2]
    detail_rows = json.loads(row.detail)
    assert [d["order_detail_id"] for d in detail_rows] == [1, 3, 4, 5]
    assert detail_rows[0]["dt"] == "2024-01-01" and set(detail_rows[0]) == set(SALE_DETAIL_COLUMNS)


def test_whole_years(spark):
    rows = spark.createDataFrame(
        [(dt.date(2004, 2, 29), dt.date(2026, 2, 28)), (dt.date(2004, 2, 29), dt.date(2026, 3, 1)),
         (dt.date(2000, 3, 15), dt.date(2026, 3, 15))],
        "b date, d date",
    )
    ages = [r.age for r in rows.select(sales.whole_years(F.col("b"), F.col("d")).alias("age")).collect()]
    assert ages == [21, 22, 26]
