"""Start-up parsing and device-day dedup on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoppulse.operators import dedup, metrics
from shoppulse.operators.startup import classify_startup, parse_startup_logs
from shoppulse.sinks.seen_set import read_seen_set, update_seen_set
from tests.fixtures import arrival, dedup_topic, startup, topic

JAN1, JAN2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _hours(df):
    return {(r.log_date, r.log_hour): r.ct for r in metrics.dau_hourly(df).collect()}


def test_streaming_rule_keeps_first_window_then_smallest_ts(spark):
    records = parse_startup_logs(dedup_topic(spark))
    kept = {(r.mid, r.log_date): r for r in dedup.first_seen_device_days(records).collect()}
    assert kept[("m1", JAN1)].ts == 1704100500000  # 09:15 wins in window 0; 08:00 came later
    assert kept[("m3", JAN2)].uid == "u3"  # tie on ts goes to the smaller uid
    assert kept[("m4", JAN1)].ts == 1704102300000  # a day late, still counted
    hours = _hours(dedup.first_seen_device_days(records))
    assert {k[1]: v for k, v in hours.items() if k[0] == JAN1} == {"09": 2, "23": 1}
    assert {k[1]: v for k, v in hours.items() if k[0] == JAN2} == {"00": 1, "09": 2}


def test_batch_rule_takes_smallest_ts(spark):
    records = parse_startup_logs(dedup_topic(spark))
    hours = _hours(dedup.first_per_device_day(records))
    assert {k[1]: v for k, v in hours.items() if k[0] == JAN1} == {"08": 1, "09": 1, "23": 1}


def test_daily_totals_and_new_devices(spark):
    records = parse_startup_logs(dedup_topic(spark))
    device_days = dedup.first_seen_device_days(records)
    dau = {r.log_date: r.dau for r in metrics.dau_total(device_days).collect()}
    assert dau == {JAN1: 3, JAN2: 3}
    new = {r.log_date: r.new_devices for r in metrics.new_devices(records).collect()}
    assert new == {JAN1: 3, JAN2: 1}


def test_stage_counts_per_window(spark):
    messages = dedup_topic(spark)
    counts = dedup.dedup_stage_counts(messages, parse_startup_logs(messages)).orderBy("arrival_window").collect()
    assert [(r.parsed, r.unseen, r.kept) for r in counts] == [(3, 3, 2), (4, 3, 2), (2, 2, 2)]


def test_time_zone_parameter(spark):
    msgs = topic(spark, [(0, 0, arrival(0), startup("m2", "u2", 1704153599999))])
    row = parse_startup_logs(msgs, tz="Asia/Shanghai").collect()[0]
    assert (row.log_date, row.log_hour) == (JAN2, "07")
    utc = parse_startup_logs(msgs).collect()[0]
    assert (utc.log_date, utc.log_hour) == (JAN1, "23")


def test_rejects_and_reasons(spark):
    # Made-up broken messages, one per rule.
    values = [
        '{"mid":',
        '[1, 2]',
        startup(None, "u", 1),
        startup("", "u", 1),
        startup(5, "u", 1),
        startup("m", "u", None),
        startup("m", "u", "12a"),
        startup("m", "u", 1.5),
        startup("m", "u", "1704100500000", logDate="1999-01-01", extra=1),
        startup("m", "u", 1704100500000),
    ]
    msgs = topic(spark, [(0, i, arrival(0), v) for i, v in enumerate(values)])
    reasons = [r.reason for r in classify_startup(msgs).orderBy("kafka_offset").collect()]
    assert reasons == [
        "malformed", "malformed", "no_mid", "no_mid", "no_mid", "no_ts", "no_ts", "no_ts", None, None,
    ]
    valid = parse_startup_logs(msgs).orderBy("kafka_offset").collect()
    assert [(r.ts, r.log_date) for r in valid] == [(1704100500000, JAN1)] * 2


def test_strings_kept_as_sent(spark):
    value = startup(" M1 ", "007", 1704100500000, type="STARTUP")
    row = parse_startup_logs(topic(spark, [(0, 0, arrival(0), value)])).collect()[0]
    assert (row.mid, row.uid, row.type) == (" M1 ", "007", "STARTUP")


def test_filter_unseen_passes_whole_first_window(spark):
    records = parse_startup_logs(dedup_topic(spark))
    unseen = dedup.filter_unseen_devices(records).where(F.col("mid") == "m1").collect()
    assert sorted(r.ts for r in unseen if r.log_date == JAN1) == [1704100500000, 1704105000000]


def test_seen_set_update_is_an_idempotent_union(spark, scratch_dir):
    keys = dedup.first_windows(parse_startup_logs(dedup_topic(spark, {0, 1})))
    path = f"{scratch_dir}/seen"
    update_seen_set(spark, path, keys)
    first = sorted(read_seen_set(spark, path).collect())
    update_seen_set(spark, path, keys)
    assert sorted(read_seen_set(spark, path).collect()) == first
    # Later windows add new keys and never raise a stored first window.
    update_seen_set(spark, path, dedup.first_windows(parse_startup_logs(dedup_topic(spark, {2}))))
    after = {(r.log_date, r.mid): r.first_window for r in read_seen_set(spark, path).collect()}
    assert len(after) == 6
    assert all(after[(r.log_date, r.mid)] == r.first_window for r in first)
