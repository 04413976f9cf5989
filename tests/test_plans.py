"""Physical-plan checks: date reads prune, batch plans stay in the JVM."""

from __future__ import annotations

from shoppulse.plans import devices, orders
from shoppulse.sinks.device_days import scan_device_days
from shoppulse.sinks.order_table import read_orders
from shoppulse.streaming.dau_job import process_startup_batch
from tests.fixtures import arrival, dedup_topic, order_message, store_order_batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_by_date_prunes_partitions(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    for batch in (0, 1, 2):
        process_startup_batch(spark, dedup_topic(spark, {batch}), batch, table, f"{scratch_dir}/q")
    df = scan_device_days(spark, table, "2024-01-02")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(log_date" in plan and "2024-01-02" in plan
    assert df.count() == 3
    empty = read_orders(spark, f"{scratch_dir}/no_orders", "2024-01-02")
    assert empty.count() == 0


def test_dedup_shuffles_device_days_once(spark, sf_dir):
    plan = _plan(devices.first_per_device_day(spark, sf_dir))
    # Partial aggregation before the shuffle, final after it: one exchange on the key.
    assert plan.count("Exchange hashpartitioning(mid") == 1


def test_order_date_read_prunes_partitions(spark, scratch_dir):
    table = f"{scratch_dir}/orders"
    rows = [(0, i, arrival(0), order_message(str(i), "1.00", f"2024-01-0{1 + i % 3} 09:00:00")) for i in range(6)]
    store_order_batch(spark, rows, 0, table)
    df = read_orders(spark, table, "2024-01-02")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(create_date" in plan and "2024-01-02" in plan
    assert sorted(r.id for r in df.collect()) == ["1", "4"]


def test_stored_table_is_built_once_for_the_same_files(spark, scratch_dir):
    dedup_topic(spark).write.parquet(f"{scratch_dir}/startup_msgs.parquet")
    first = devices.stored_device_days(spark, scratch_dir)
    assert devices.stored_device_days(spark, scratch_dir) == first
    dedup_topic(spark).write.mode("append").parquet(f"{scratch_dir}/startup_msgs.parquet")
    assert devices.stored_device_days(spark, scratch_dir) != first
