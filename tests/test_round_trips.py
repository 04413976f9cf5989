"""Queries without reference SQL, checked against a brute-force version or a
round trip over the sf0.01 tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from shoppulse.plans import change_log, devices, jobs, reports


def _after_images_by_hand(data_dir: str) -> dict:
    """(seq, row_pos) -> dict, built in plain Python from the change-log file."""
    table = pq.read_table(f"{data_dir}/change_entries.parquet").to_pylist()
    seen, out = set(), {}
    for entry in table:
        if entry["seq"] in seen:
            continue
        seen.add(entry["seq"])
        if (entry["db"], entry["entry_type"], entry["tbl"], entry["event_type"]) != (
            "shopdb", "ROWDATA", "order_info", "INSERT"
        ):
            continue
        for pos, row in enumerate(entry["rows"]):
            image = {}
            for pair in row["after"]:
                image[pair["name"]] = pair["value"]
            out[(entry["seq"], pos)] = image
    return out


def test_rows_to_json_equals_python_build(spark, sf_dir):
    expected = _after_images_by_hand(sf_dir)
    actual = {(r.seq, r.row_pos): json.loads(r.value) for r in change_log.cdc_rows_to_json(spark, sf_dir).collect()}
    assert actual == expected


def test_stream_cdc_and_sink_round_trip(spark, sf_dir):
    batch = {(r.seq, r.row_pos): json.loads(r.value) for r in change_log.cdc_rows_to_json(spark, sf_dir).collect()}
    streamed = {(r.seq, r.row_pos): json.loads(r.value) for r in jobs.stream_cdc_job(spark, sf_dir).collect()}
    assert streamed == batch
    published = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in jobs.sink_messages(spark, sf_dir).collect())
    assert published == sorted(json.dumps(v, sort_keys=True) for v in batch.values())


def test_dashboard_arrays_equal_zero_filled_points(spark, sf_dir):
    row = reports.dashboard_refresh(spark, sf_dir).collect()[0]
    points = {(r.series, r.day, r.hour): r.value for r in reports.hourly_zero_fill(spark, sf_dir).collect()}
    for series, day, arr in (("dau", "today", row.dau_today), ("dau", "yesterday", row.dau_yesterday),
                             ("order_amount", "today", row.gmv_today), ("order_amount", "yesterday", row.gmv_yesterday)):
        assert [float(v) for v in arr] == [points[(series, day, f"{h:02d}")] for h in range(24)]


def test_watermarked_stream_emits_real_device_days_once(spark, sf_dir):
    emitted = jobs.stream_dau_watermarked(spark, sf_dir).collect()
    keys = [(r.mid, r.log_date) for r in emitted]
    assert len(keys) == len(set(keys)) and keys
    valid = {(r.mid, r.log_date) for r in devices.first_per_device_day(spark, sf_dir).select("mid", "log_date").collect()}
    assert set(keys) <= valid
