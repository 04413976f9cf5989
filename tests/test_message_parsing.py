"""Only a message that is exactly one JSON object with usable members is valid."""

from __future__ import annotations

import datetime as dt

import pytest

from shoppulse.operators.orders import classify_orders
from shoppulse.operators.startup import classify_startup, rejected_startup, text_of_rejected
from shoppulse.schemas import TOPIC

ARRIVAL = dt.datetime(2024, 1, 1)
STARTUP = '{"mid":"m1","ts":1704100500000}'
ORDER = '{"id":"1","create_time":"2024-01-01 10:00:00"}'


def reason(spark, classify, value):
    return classify(spark.createDataFrame([(0, 0, ARRIVAL, value)], TOPIC)).first().reason


@pytest.mark.parametrize("classify, good", [(classify_startup, STARTUP), (classify_orders, ORDER)])
def test_anything_but_one_object_is_malformed(spark, classify, good):
    # Deliberately corrupted messages, made up for this test.
    broken = [None, "", " ", "[]", "null", "1", good + " x", good + good, f"{good},{good}", f"[{good}]"]
    broken += [good + "]", good + "] junk", good + '],{"a":1}', good + ',{"_end":"1"}]']
    broken += [good.replace('"', "'"), good[:-1] + ',"x":NaN}', good[:-1]]
    assert [v for v in broken if reason(spark, classify, v) != "malformed"] == []
    assert reason(spark, classify, f" {good}\n") is None


@pytest.mark.parametrize("ts", ["1704100500000000000", '"1704100500000\\n"', "253402300800000", "1.5", "99999999999999999999"])
def test_unusable_start_time_is_quarantined(spark, ts):
    assert reason(spark, classify_startup, f'{{"mid":"m1","ts":{ts}}}') == "no_ts"


def test_creation_time_ends_with_its_seconds(spark):
    assert reason(spark, classify_orders, ORDER.replace(":00:00", ":00:00\\n")) == "bad_create_time"


def test_batches_keep_the_text_of_rejected_messages_only(spark):
    landed = spark.createDataFrame([(0, 0, ARRIVAL, STARTUP), (0, 1, ARRIVAL, "[]")], TOPIC)
    cached = text_of_rejected(classify_startup(landed))
    assert {(r.kafka_offset, r.mid, r.value) for r in cached.collect()} == {(0, "m1", None), (1, None, "[]")}
    assert [(r.value, r.reason) for r in rejected_startup(cached).collect()] == [("[]", "malformed")]
