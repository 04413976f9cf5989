"""Tables that fold micro-batches: order states and devices. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shoppulse.operators.metrics import day_over_day, rolling_actives
from shoppulse.schemas import CHANGE_ENTRY
from shoppulse.sinks.device_registry import read_devices
from shoppulse.sinks.order_state import read_order_state
from shoppulse.streaming.device_registry_job import process_registry_batch, start_device_registry_stream
from shoppulse.streaming.order_state_job import process_change_batch, start_order_state_stream
from tests.fixtures import UTC, after, arrival, dedup_topic, startup, topic


def _entry(seq, event, *rows, table="order_info"):
    changed = dt.datetime(2024, 1, 1, 9, seq, tzinfo=UTC)
    return (seq, "shop", table, "ROWDATA", event, changed, [{"after": after(**row)} for row in rows])


ENTRIES = [
    _entry(1, "INSERT", {"id": "1", "order_status": "1001", "total_amount": "5.005"}, {"id": "2", "order_status": "1001"}),
    _entry(2, "UPDATE", {"id": "1", "order_status": "1002"}, {"id": "", "order_status": "1002"}, {"order_status": "1002"}),
    _entry(3, "UPDATE", {"id": "3", "order_status": "1004"}, {"id": "3", "order_status": "1005"}),
    _entry(4, "DELETE", {}),
    _entry(5, "UPDATE", {"id": "1", "order_status": "9"}, table="ORDER_INFO"),
]
STATES = {("1", "1002", 2), ("2", "1001", 1), ("3", "1005", 2)}


def _states(spark, table):
    return {(r.id, r.order_status, r.versions) for r in read_order_state(spark, table).collect()}


def test_order_states_survive_replays_and_late_copies(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    batches = [ENTRIES[2:], ENTRIES[:2], ENTRIES[1:4]]  # out of order, and with entries that came before
    for number in (0, 1, 1, 2, 0, 2):
        batch = spark.createDataFrame(batches[number], CHANGE_ENTRY)
        process_change_batch(spark, batch, number, table, quarantine, "shop")
    assert _states(spark, table) == STATES
    assert spark.read.parquet(quarantine).count() == 2


def test_order_state_stream_goes_on_with_a_new_checkpoint(spark, scratch_dir):
    landed, table = f"{scratch_dir}/log", f"{scratch_dir}/t"
    spark.createDataFrame(ENTRIES, CHANGE_ENTRY).write.parquet(landed)
    for checkpoint in ("a", "a", "b"):
        start_order_state_stream(
            spark, landed, table, f"{scratch_dir}/q", f"{scratch_dir}/{checkpoint}", "shop"
        ).awaitTermination()
        assert _states(spark, table) == STATES


def test_devices_do_not_depend_on_batches(spark, scratch_dir):
    whole, cut = f"{scratch_dir}/whole", f"{scratch_dir}/cut"
    landed = f"{scratch_dir}/landed"
    dedup_topic(spark).write.parquet(landed)
    for checkpoint in ("a", "b"):
        start_device_registry_stream(spark, landed, whole, f"{whole}-q", f"{scratch_dir}/{checkpoint}").awaitTermination()
    for number, windows in enumerate([{2}, {0}, None]):  # the last micro-batch brings all again
        for _ in range(2):  # each micro-batch runs twice
            process_registry_batch(spark, dedup_topic(spark, windows), number, cut, f"{cut}-q")
    rows = sorted(read_devices(spark, whole).collect())
    assert rows == sorted(read_devices(spark, cut).collect())
    busiest = next(r for r in rows if r.mid == "m1")
    assert (busiest.first_date, busiest.last_date) == (dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert (busiest.active_days, busiest.starts) == (2, 4)


def test_current_record_is_the_latest_with_nulls_last(spark, scratch_dir):
    values = [startup("m", None, 1704100000000, vs="1"), startup("m", "u", 1704100000000, vs="2"), startup("m", "a", 1, vs="3")]
    landed = topic(spark, [(0, i, arrival(i), value) for i, value in enumerate(values)])
    process_registry_batch(spark, landed, 0, f"{scratch_dir}/t", f"{scratch_dir}/q")
    (device,) = read_devices(spark, f"{scratch_dir}/t").collect()
    assert (device.uid, device.vs, device.first_date) == ("u", "2", dt.date(1970, 1, 1))


def test_rolling_actives_count_a_device_once(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    seen = {"a": [0, 3, 6, 13], "b": [3], "c": [13, 41]}
    rows = [(mid, day(n)) for mid, days in seen.items() for n in days]
    found = {tuple(r) for r in rolling_actives(spark.createDataFrame(rows + rows[:2], "mid string, log_date date")).collect()}
    active = lambda n, width: sum(any(n - width < d <= n for d in days) for days in seen.values())
    assert found == {(day(n), active(n, 1), active(n, 7), active(n, 28)) for n in (0, 3, 6, 13, 41)}


def test_changes_need_the_day_before(spark):
    day = lambda n: dt.date(2024, 1, n)
    active = spark.createDataFrame([(day(1), 4), (day(2), 5), (day(4), 5)], "log_date date, dau bigint")
    new = spark.createDataFrame([(day(1), 4)], "log_date date, new_devices bigint")
    amounts = spark.createDataFrame([(day(2), 10.0), (day(3), 5.0)], "create_date date, gmv double")
    rows = {r.report_date.day: tuple(r)[1:] for r in day_over_day(active, new, amounts).collect()}
    assert rows == {
        1: (4, 4, None, None, None, None), 2: (5, 0, 10.0, 25.0, -100.0, None),
        3: (0, 0, 5.0, -100.0, None, -50.0), 4: (5, 0, None, None, None, None),
    }
