"""Streaming jobs over several landed files: batches, restarts and replays.

Each landed file is one micro-batch (``maxFilesPerTrigger=1``). All rows are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time


from shoppulse.operators import metrics
from shoppulse.operators.orders import classify_orders
from shoppulse.plans.compaction import compact_device_days, compact_orders, finish_interrupted
from shoppulse.plans.jobs import rebuild_device_days
from shoppulse.schemas import DEVICE_DAY_COLUMNS
from shoppulse.sinks.device_days import read_device_days
from shoppulse.sinks.order_table import read_orders
from shoppulse.sinks.storage import rename
from shoppulse.sources.topics import read_topic_stream
from shoppulse.streaming.dau_job import process_startup_batch, start_dau_stream
from shoppulse.streaming.dedup_state import start_dedup_state_stream
from shoppulse.streaming.device_registry_job import process_registry_batch
from shoppulse.streaming.live_metrics import read_metrics, refresh_order_metrics
from shoppulse.streaming.order_job import process_order_batch, start_order_stream
from tests.fixtures import arrival, dedup_topic, order_message, startup, store_order_batch, topic

JAN1, JAN2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _land(df, folder: str, name: str) -> None:
    """Write one landed file, with a later modification time than the ones before."""
    df.coalesce(1).write.parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_tmp_{name}/{part}", f"{folder}/{name}.parquet")
    stamp = time.time() + len(os.listdir(folder))
    os.utime(f"{folder}/{name}.parquet", (stamp, stamp))


def _dau_stream(spark, landing, run):
    return start_dau_stream(
        spark,
        read_topic_stream(spark, landing, max_files_per_trigger=1),
        f"{run}/device_days",
        f"{run}/quarantine",
        f"{run}/checkpoint",
    )


def test_batches_are_cached_apart_from_their_files(spark, scratch_dir, monkeypatch):
    """One task may read a whole landed file, so rows are spread before they are cached."""
    batch, plans = dedup_topic(spark).coalesce(2), []
    persist = type(batch).persist

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return persist(df)

    monkeypatch.setattr(type(batch), "persist", noted)
    process_startup_batch(spark, batch, 0, f"{scratch_dir}/t", f"{scratch_dir}/q")
    process_registry_batch(spark, batch, 0, f"{scratch_dir}/devices", f"{scratch_dir}/devices-q")
    assert len(plans) > 1 and all("Exchange hashpartitioning" in plan or "InMemoryTableScan" in plan for plan in plans)


def test_order_batches_are_cached_apart_from_their_files(spark, scratch_dir, monkeypatch):
    batch, plans = dedup_topic(spark).coalesce(2), []
    persist = type(batch).persist

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return persist(df)

    monkeypatch.setattr(type(batch), "persist", noted)
    process_order_batch(spark, batch, 0, f"{scratch_dir}/t", f"{scratch_dir}/q")
    assert "Exchange hashpartitioning" in plans[0]


def test_dau_stream_first_batch_wins_and_restart(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    for batch in (0, 1):
        _land(dedup_topic(spark, {batch}), landing, f"b{batch}")
    _dau_stream(spark, landing, scratch_dir).awaitTermination()
    # Restart from the checkpoint after a new file lands: only it is processed.
    _land(dedup_topic(spark, {2}), landing, "b2")
    _dau_stream(spark, landing, scratch_dir).awaitTermination()
    stored = read_device_days(spark, f"{scratch_dir}/device_days")
    assert stored.count() == 6
    hours = {(r.log_date, r.log_hour): r.ct for r in metrics.dau_hourly(stored).collect()}
    assert hours == {(JAN1, "09"): 2, (JAN1, "23"): 1, (JAN2, "00"): 1, (JAN2, "09"): 2}
    assert sorted(r.batch_id for r in stored.select("batch_id").distinct().collect()) == [0, 1, 2]


def test_dau_batch_replay_leaves_table_unchanged(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    for batch in (0, 1):
        process_startup_batch(spark, dedup_topic(spark, {batch}), batch, table, quarantine)
    before = sorted(read_device_days(spark, table).collect())
    process_startup_batch(spark, dedup_topic(spark, {1}), 1, table, quarantine)
    assert sorted(read_device_days(spark, table).collect()) == before


def test_dau_compaction_keeps_rows(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    for batch in (0, 1, 2):
        process_startup_batch(spark, dedup_topic(spark, {batch}), batch, table, quarantine)
    before = sorted(read_device_days(spark, table).drop("batch_id").collect())
    compact_device_days(spark, table)
    after = read_device_days(spark, table)
    assert sorted(after.drop("batch_id").collect()) == before
    # One batch folder per date, below the number of any micro-batch.
    per_date = {r.log_date: r.batch_id for r in after.select("log_date", "batch_id").distinct().collect()}
    assert per_date == {JAN1: -1, JAN2: -1}
    # The last micro-batch runs again and changes nothing.
    process_startup_batch(spark, dedup_topic(spark, {2}), 2, table, quarantine)
    assert sorted(read_device_days(spark, table).drop("batch_id").collect()) == before
    assert compact_device_days(spark, table) == []
    # A later batch still sees the compacted device-days as seen.
    process_startup_batch(spark, dedup_topic(spark, {0}), 3, table, quarantine)
    assert read_device_days(spark, table).count() == len(before)


def test_order_upsert_resend_moves_date_and_copies_are_ignored(spark, scratch_dir):
    table = f"{scratch_dir}/orders"
    first = (0, 0, arrival(0), order_message("1", "10.00", "2024-01-01 09:00:00"))
    store_order_batch(spark, [first, (0, 1, arrival(0), order_message("2", 5, "2024-01-01 10:00:00"))], 0, table)
    # Order 1 is sent again with a new date; a late copy of its first message lands too.
    resent = (1, 0, arrival(1), order_message("1", "12.50", "2024-01-02 08:00:00", order_status="1002"))
    copy = (0, 0, arrival(2), first[3])
    store_order_batch(spark, [resent], 1, table)
    store_order_batch(spark, [copy], 2, table)
    current = {r.id: r for r in read_orders(spark, table).collect()}
    assert set(current) == {"1", "2"}
    assert (current["1"].create_date, float(current["1"].total_amount)) == (JAN2, 12.5)
    assert [r.id for r in read_orders(spark, table, date="2024-01-01").collect()] == ["2"]
    gmv = {r.create_date: r.gmv for r in metrics.gmv_total(read_orders(spark, table)).collect()}
    assert gmv == {JAN1: 5.0, JAN2: 12.5}
    # Replaying batch 1 changes nothing; compaction keeps the same rows.
    store_order_batch(spark, [resent], 1, table)
    before = sorted(read_orders(spark, table).collect())
    compact_orders(spark, table)
    assert sorted(read_orders(spark, table).collect()) == before
    assert read_orders(spark, table).count() == spark.read.parquet(table).count()


def test_order_stream_end_to_end(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    _land(topic(spark, [(0, 0, arrival(0), order_message("1", "1.005", "2024-01-01 09:00:00")),
                        (0, 1, arrival(0), '{"id": "2", "create_time": "2024-01-01"}')]), landing, "b0")
    _land(topic(spark, [(0, 2, arrival(1), order_message("1", "2.00", "2024-01-01 09:30:00"))]), landing, "b1")
    start_order_stream(
        spark, read_topic_stream(spark, landing, max_files_per_trigger=1),
        f"{scratch_dir}/orders", f"{scratch_dir}/quarantine", f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    rows = read_orders(spark, f"{scratch_dir}/orders").collect()
    assert [(r.id, float(r.total_amount), r.create_hour) for r in rows] == [("1", 2.0, "09")]
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine").select("reason").collect()
    assert [r.reason for r in rejected] == ["bad_create_time"]


def test_amounts_round_half_up_and_bad_amounts_are_null(spark):
    values = [
        order_message("1", "10.5", "2024-01-01 09:00:00"),
        order_message("2", 10.5, "2024-01-01 09:00:00"),
        order_message("3", "", "2024-01-01 09:00:00"),
        order_message("4", "1.005", "2024-01-01 09:00:00"),
        order_message("5", None, "2024-01-01 09:00:00"),
        order_message("6", "abc", "2024-01-01 09:00:00"),
        order_message("7", "1", "2024-02-30 09:00:00"),
        order_message("", "1", "2024-01-01 09:00:00"),
        order_message(8, "1", "2024-01-01 09:00:00"),
    ]
    msgs = topic(spark, [(0, i, arrival(0), v) for i, v in enumerate(values)])
    rows = classify_orders(msgs).orderBy("kafka_offset").collect()
    amounts = [None if r.total_amount is None else float(r.total_amount) for r in rows[:6]]
    assert amounts == [10.5, 10.5, None, 1.01, None, None]
    assert [r.reason for r in rows] == [None] * 6 + ["bad_create_time", "no_id", "no_id"]
    assert all(r.create_date == JAN1 and r.create_hour == "09" for r in rows[:6])
    assert rows[0].id == "1"


def test_interrupted_compaction_is_completed(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    process_startup_batch(spark, dedup_topic(spark, {0, 1}), 0, table, quarantine)
    before = sorted(read_device_days(spark, table).collect())
    # Simulate a stop between the two renames of one date.
    rename(spark, f"{table}/log_date=2024-01-02", f"{table}/_replaced-x/log_date=2024-01-02")
    assert read_device_days(spark, table).count() < len(before)
    assert finish_interrupted(spark, table) == ["log_date=2024-01-02"]
    assert sorted(read_device_days(spark, table).collect()) == before


def test_window_split_across_batches_keeps_window_rule(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    # Both records arrive in the same 3-second window, but land in two batches.
    later_ts = topic(spark, [(0, 0, arrival(0, 0.2), startup("m1", "u1", 1704105000000)),
                             (0, 1, arrival(0, 0.3), startup("m9", "u9", 1704105000000))])
    earlier_ts = topic(spark, [(0, 2, arrival(0, 2.5), startup("m1", "u1", 1704100500000))])
    process_startup_batch(spark, later_ts, 0, table, quarantine)
    process_startup_batch(spark, earlier_ts, 1, table, quarantine)
    rows = {r.mid: r for r in read_device_days(spark, table).collect()}
    assert rows["m1"].ts == 1704100500000 and rows["m9"].ts == 1704105000000
    # Replaying the second batch leaves the same table.
    process_startup_batch(spark, earlier_ts, 1, table, quarantine)
    assert {r.mid: r.ts for r in read_device_days(spark, table).collect()} == {
        "m1": 1704100500000, "m9": 1704105000000
    }
    # A record from a later window never replaces the kept one.
    process_startup_batch(spark, topic(spark, [(0, 3, arrival(1), startup("m1", "u0", 1704096000000))]), 2,
                          table, quarantine)
    assert {r.mid: r.ts for r in read_device_days(spark, table).collect()}["m1"] == 1704100500000


def test_live_metrics_follow_a_moved_order(spark, scratch_dir):
    table, metrics_path = f"{scratch_dir}/orders", f"{scratch_dir}/metrics"
    first = [(0, 0, arrival(0), order_message("1", "10.00", "2024-01-01 09:00:00"))]
    store_order_batch(spark, first, 0, table)
    refresh_order_metrics(spark, table, metrics_path, [JAN1])
    assert {(r.day, r.hour): r.value for r in read_metrics(spark, metrics_path).collect()} == {
        (JAN1, None): 10.0, (JAN1, "09"): 10.0
    }
    # The order is sent again with another date: both dates are refreshed.
    moved = [(0, 1, arrival(1), order_message("1", "12.00", "2024-01-02 10:00:00"))]
    store_order_batch(spark, moved, 1, table)
    refresh_order_metrics(spark, table, metrics_path, [JAN1, JAN2])
    assert {(r.day, r.hour): r.value for r in read_metrics(spark, metrics_path).collect()} == {
        (JAN2, None): 12.0, (JAN2, "10"): 12.0
    }


def test_backfill_replaces_whole_dates_of_a_stream_table(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    for batch in (0, 1, 2):
        process_startup_batch(spark, dedup_topic(spark, {batch}), batch, table, quarantine)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    _land(dedup_topic(spark), landing, "all")
    rebuild_device_days(spark, f"{landing}/all.parquet", table, f"{scratch_dir}/q2")
    rows = read_device_days(spark, table).collect()
    assert len(rows) == 6 and len({(r.mid, r.log_date) for r in rows}) == 6
    hours = {(r.log_date, r.log_hour): r.ct for r in metrics.dau_hourly(read_device_days(spark, table)).collect()}
    assert {k[1]: v for k, v in hours.items() if k[0] == JAN1} == {"08": 1, "09": 1, "23": 1}


def test_state_dedup_over_batches_restart_and_new_checkpoint(spark, scratch_dir):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    os.makedirs(landing)

    def run(checkpoint: str):
        source = read_topic_stream(spark, landing, max_files_per_trigger=1)
        start_dedup_state_stream(spark, source, table, f"{scratch_dir}/{checkpoint}").awaitTermination()
        return spark.read.parquet(table)

    for batch in (0, 1):
        _land(dedup_topic(spark, {batch}), landing, f"b{batch}")
    run("a")
    _land(dedup_topic(spark, {2}), landing, "b2")
    stored = run("a")  # a restart handles the new file only and still knows the devices
    process_startup_batch(spark, dedup_topic(spark), 0, f"{scratch_dir}/t", f"{scratch_dir}/q")
    expected = read_device_days(spark, f"{scratch_dir}/t").select(*DEVICE_DAY_COLUMNS)
    rows = sorted(stored.select(*DEVICE_DAY_COLUMNS).collect())
    assert len(rows) == 6 and [tuple(r) for r in rows] == [tuple(r) for r in sorted(expected.collect())]
    # A new checkpoint emits all again and overwrites nothing.
    again = run("b")
    assert again.count() == 12 and sorted(again.select(*DEVICE_DAY_COLUMNS).distinct().collect()) == rows
