"""Start-up messages -> daily active device table, one micro-batch at a time.

Per micro-batch:

1. parse and validate; invalid messages go to the quarantine (one row per
   message, copies folded, messages quarantined by earlier batches skipped);
2. keep one record per device-day: the earliest arrival window, then the
   smallest ts, then the tie fields (copies of a message never win);
3. drop device-days that earlier batches stored with an earlier (or equal
   and better) record; the table is the seen set, read only for the dates in
   the batch;
4. write the rest into the batch's own ``(log_date, batch_id)`` partitions.

Device-day state lives in the table, so it never expires and a record days late
still opens a device-day that is unseen. Windows are taken from arrival times,
not from batch boundaries: a batch holding several windows applies the
earliest-window rule inside, and a window split across batches is settled by
the sink (see :mod:`shoppulse.sinks.device_days`), so the table does not depend
on how the stream is cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.dedup import first_seen_and_rejected, first_seen_part, rejected_part
from shoppulse.operators.startup import classify_startup
from shoppulse.sinks.device_days import batch_dates, read_device_days, store_first_seen
from shoppulse.sinks.first_days import update_first_days
from shoppulse.sinks.quarantine import quarantine_batch, read_quarantine_batches
from shoppulse.sinks.storage import first_batch
from shoppulse.sources.topics import read_topic_stream

BatchHook = Callable[[SparkSession, int, list], None]


def process_startup_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    table_path: str,
    quarantine_path: str,
    first_days_path: str | None = None,
) -> list:
    """Run one micro-batch; returns the dates it touched."""
    # Parsed once for both the quarantine and the kept rows.
    both = first_seen_and_rejected(classify_startup(batch)).persist()
    quarantine_batch(spark, rejected_part(both), quarantine_path, batch_id)
    candidates = first_seen_part(both)
    dates = batch_dates(candidates, "log_date")
    store_first_seen(spark, table_path, candidates, batch_id, dates)
    if first_days_path:
        update_first_days(spark, first_days_path, candidates, batch_id)
    both.unpersist()
    return dates


def start_dau_stream(
    spark: SparkSession,
    source: DataFrame | str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    after_batch: BatchHook | None = None,
    first_days_path: str | None = None,
) -> StreamingQuery:
    """Start the job. ``source`` is a landed-topic path or a streaming DataFrame.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what
    is available, then stop). ``after_batch`` runs after each batch is stored,
    with the dates it touched. With ``first_days_path``, each device's first active
    date is kept there too.
    """
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source

    stored = read_device_days(spark, table_path), read_quarantine_batches(spark, quarantine_path)
    first = first_batch(spark, checkpoint_path, *stored)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        dates = process_startup_batch(spark, batch, first + batch_id, table_path, quarantine_path, first_days_path)
        if after_batch is not None:
            after_batch(spark, first + batch_id, dates)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

