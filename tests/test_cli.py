"""The command-line runner finds every report and passes its options."""

from __future__ import annotations

from shoppulse.__main__ import main


def test_runner_writes_a_report(spark, sf_dir, scratch_dir):
    out = f"{scratch_dir}/figures"
    main(["realtime_total", sf_dir, "--date", "2026-03-15", "--out", out])
    rows = spark.read.parquet(out).orderBy("pos").collect()
    assert [r.id for r in rows] == ["dau", "new_mid", "order_amount"]
