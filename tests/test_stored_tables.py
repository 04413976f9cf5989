"""Tables keep what they hold when a copy comes late or a stream starts anew.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

from shoppulse.plans.compaction import compact_orders
from shoppulse.plans.jobs import rebuild_device_days
from shoppulse.sinks.device_days import read_device_days
from shoppulse.sinks.first_days import first_seen_on
from shoppulse.sinks.order_index import stored_versions
from shoppulse.sinks.order_table import index_path, read_orders
from shoppulse.sinks.quarantine import read_quarantine
from shoppulse.streaming.dau_job import process_startup_batch, start_dau_stream
from shoppulse.streaming.messages_job import read_messages, start_message_stream, store_new_messages
from shoppulse.streaming.order_job import start_order_stream
from tests.fixtures import arrival, dedup_topic, order_message, startup, store_order_batch, topic


def _amounts(spark, table):
    return {r.id: float(r.total_amount) for r in read_orders(spark, table).collect()}


def test_late_copy_of_a_superseded_order_changes_nothing(spark, scratch_dir):
    table = f"{scratch_dir}/orders"
    older = order_message("1", "10.00", "2024-01-01 09:00:00")
    newer = order_message("1", "20.00", "2024-01-01 09:00:00")
    store_order_batch(spark, [(0, 0, arrival(0), older), (0, 1, arrival(1), newer)], 0, table)
    store_order_batch(spark, [(0, 0, arrival(5), older)], 1, table)
    assert _amounts(spark, table) == {"1": 20.0}
    compact_orders(spark, table)
    store_order_batch(spark, [(0, 0, arrival(6), older)], 2, table)
    assert _amounts(spark, table) == {"1": 20.0}
    # A message that is new still counts, and so does the same batch run again.
    latest = [(0, 2, arrival(7), order_message("1", "30.00", "2024-01-01 09:00:00"))]
    for _ in range(2):
        store_order_batch(spark, latest, 3, table)
        assert _amounts(spark, table) == {"1": 30.0}


def _folder(scratch_dir, name, df):
    df.write.parquet(f"{scratch_dir}/{name}")
    return f"{scratch_dir}/{name}"


def test_new_checkpoint_after_a_rebuild_keeps_device_days_and_quarantine(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    bad = topic(spark, [(1, 0, arrival(0), "not json")])
    rebuild_device_days(spark, _folder(scratch_dir, "old", dedup_topic(spark).union(bad)), table, quarantine)
    before = {(r.mid, r.log_date) for r in read_device_days(spark, table).collect()}
    rows = [(2, 0, arrival(9), startup("new", "u", 1704096000000)), (2, 1, arrival(9), "[]")]
    landed = _folder(scratch_dir, "fresh", topic(spark, rows))
    for checkpoint in ("a", "a", "b"):  # a restart, then a new checkpoint
        start_dau_stream(spark, landed, table, quarantine, f"{scratch_dir}/{checkpoint}").awaitTermination()
    after = [(r.mid, r.log_date) for r in read_device_days(spark, table).collect()]
    assert len(after) == len(set(after)) == len(before) + 1 and before < set(after)
    assert sorted(r.value for r in read_quarantine(spark, quarantine).collect()) == ["[]", "not json"]


def test_new_checkpoint_keeps_orders_and_messages(spark, scratch_dir):
    orders, messages = f"{scratch_dir}/orders", f"{scratch_dir}/messages"
    for n in (0, 1):
        row = (0, n, arrival(n), order_message(str(n), "1.00", "2024-01-01 09:00:00"))
        landed = _folder(scratch_dir, f"in{n}", topic(spark, [row]))
        start_order_stream(spark, landed, orders, f"{scratch_dir}/q", f"{scratch_dir}/o{n}").awaitTermination()
        start_message_stream(spark, landed, messages, f"{scratch_dir}/m{n}").awaitTermination()
    assert _amounts(spark, orders) == {"0": 1.0, "1": 1.0}
    assert sorted(r.kafka_offset for r in read_messages(spark, messages).collect()) == [0, 1]
    assert "first-batch-1" in os.listdir(f"{scratch_dir}/o1")


def test_message_arrives_with_its_earliest_copy_however_the_stream_is_cut(spark, scratch_dir):
    later, earlier = (topic(spark, [(0, 0, arrival(n), "x")]) for n in (5, 1))
    store_new_messages(spark, f"{scratch_dir}/two", later, 0)
    store_new_messages(spark, f"{scratch_dir}/two", earlier, 1)
    store_new_messages(spark, f"{scratch_dir}/one", later.union(earlier), 0)
    two, one = (read_messages(spark, f"{scratch_dir}/{name}").collect() for name in ("two", "one"))
    assert two == one and len(one) == 1


def test_batch_run_again_after_compaction_keeps_orders(spark, scratch_dir):
    table = f"{scratch_dir}/orders"
    batches = [
        [(0, 0, arrival(0), order_message("1", "1.00", "2024-01-01 09:00:00")),
         (0, 1, arrival(0), order_message("x-2", "2.00", "2024-01-01 09:00:00"))],
        [(0, 2, arrival(1), order_message("1", "3.00", "2024-01-02 09:00:00")),
         (0, 3, arrival(1), order_message("5000000", "4.00", "2024-01-01 09:00:00"))],
    ]
    for number, rows in enumerate(batches):
        store_order_batch(spark, rows, number, table)
    compact_orders(spark, table)
    for _ in range(2):
        store_order_batch(spark, batches[1], 1, table)
        assert _amounts(spark, table) == {"1": 3.0, "x-2": 2.0, "5000000": 4.0}
    store_order_batch(spark, [(0, 4, arrival(2), order_message("x-2", "5.00", "2024-01-03 09:00:00"))], 2, table)
    assert _amounts(spark, table) == {"1": 3.0, "x-2": 5.0, "5000000": 4.0}


def test_only_the_blocks_of_a_batch_are_looked_up(spark, scratch_dir):
    table = f"{scratch_dir}/orders"
    ids = ["7", "1000007", "2000007"]
    rows = [(0, n, arrival(0), order_message(i, "1.00", "2024-01-01 09:00:00")) for n, i in enumerate(ids)]
    store_order_batch(spark, rows, 0, table)
    asked = spark.createDataFrame([("1000007",), ("1999999",)], "id string")
    found = stored_versions(spark, index_path(table), asked, 1)
    assert [r.id for r in found.collect()] == ["1000007"]
    assert {path.split("id_block=")[1].split("/")[0] for path in found.inputFiles()} == {"1"}


def test_table_without_index_gets_one(spark, scratch_dir):
    table = f"{scratch_dir}/orders"
    store_order_batch(spark, [(0, 0, arrival(0), order_message("1", "1.00", "2024-01-01 09:00:00"))], 0, table)
    older = f"{scratch_dir}/older"
    spark.read.parquet(table).write.partitionBy("create_date", "batch_id").parquet(older)
    store_order_batch(spark, [(0, 1, arrival(1), order_message("1", "2.00", "2024-01-02 09:00:00"))], 1, older)
    assert _amounts(spark, older) == {"1": 2.0}


def test_new_devices_of_a_date_follow_late_records(spark, scratch_dir):
    table, quarantine, first_days = (f"{scratch_dir}/{name}" for name in ("t", "q", "first"))
    day = 86_400_000
    batches = [[("a", 3), ("b", 3), ("b", 4)], [("a", 2), ("c", 3)], [("a", 3), ("b", 5), ("a", 1)]]
    for number, rows in enumerate(batches):
        landed = [(0, 10 * number + i, arrival(number), startup(m, "u", d * day)) for i, (m, d) in enumerate(rows)]
        for _ in range(2):  # each batch runs twice
            process_startup_batch(spark, topic(spark, landed), number, table, quarantine, first_days)
    new = {d: {r.mid for r in first_seen_on(spark, first_days, f"1970-01-0{d + 1}").collect()} for d in range(1, 6)}
    assert new == {1: {"a"}, 2: set(), 3: {"b", "c"}, 4: set(), 5: set()}
