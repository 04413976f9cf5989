"""Dashboard payloads and laws over the shared sf0.01 tables."""

from __future__ import annotations

import json

from shoppulse.plans import devices, reports
from tests.helpers import duck, spark_rows
from shoppulse.plans import reports_sql


def test_report_json_matches_the_row_reports(spark, sf_dir):
    row = reports.report_to_json(spark, sf_dir).collect()[0]
    totals = json.loads(row.totals_json)
    expected = reports.realtime_total(spark, sf_dir).orderBy("pos").collect()
    assert [t["id"] for t in totals] == ["dau", "new_mid", "order_amount"]
    assert [t["value"] for t in totals] == [r.value for r in expected]
    dau_hours = json.loads(row.dau_hours_json)
    hours = reports.realtime_hours_dau(spark, sf_dir).collect()
    assert dau_hours["today"] == {h.hour: h.today for h in hours if h.today is not None}
    assert dau_hours["yesterday"] == {h.hour: h.yesterday for h in hours if h.yesterday is not None}
    gmv_hours = json.loads(row.gmv_hours_json)
    gmv = reports.realtime_hours_gmv(spark, sf_dir).collect()
    assert gmv_hours["today"] == {h.hour: h.today for h in gmv if h.today is not None}


def test_dashboard_refresh_laws(spark, sf_dir):
    row = reports.dashboard_refresh(spark, sf_dir).collect()[0]
    for arr in (row.dau_today, row.dau_yesterday, row.gmv_today, row.gmv_yesterday):
        assert len(arr) == 24
    assert sum(row.dau_today) == row.dau
    figures = {r.id: r.value for r in reports.realtime_total(spark, sf_dir).collect()}
    assert (row.dau, row.new_mid) == (figures["dau"], figures["new_mid"])
    assert abs(row.order_amount - figures["order_amount"]) < 1e-6


def test_zero_fill_has_96_points(spark, sf_dir):
    rows = reports.hourly_zero_fill(spark, sf_dir).collect()
    assert len(rows) == 96 and len({(r.series, r.day, r.hour) for r in rows}) == 96
    con = duck(sf_dir)
    expected = sorted(con.execute(reports_sql.HOURLY_ZERO_FILL).fetchall())
    assert sorted(spark_rows(reports.hourly_zero_fill(spark, sf_dir))) == [tuple(r) for r in expected]


def test_approximate_dau_within_three_percent(spark, sf_dir):
    exact = {r.log_date: r.dau for r in devices.dau_total(spark, sf_dir).collect()}
    approx = {r.log_date: r.dau_est for r in devices.dau_total_approx(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    for day, dau in exact.items():
        assert abs(approx[day] - dau) <= 0.03 * dau


def test_hourly_counts_sum_to_daily(spark, sf_dir):
    daily = {r.log_date: r.dau for r in devices.dau_total(spark, sf_dir).collect()}
    summed: dict = {}
    for r in devices.dau_hourly(spark, sf_dir).collect():
        summed[r.log_date] = summed.get(r.log_date, 0) + r.ct
    assert summed == daily
