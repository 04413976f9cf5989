"""Device-day dedup kept in Structured Streaming state instead of a table.

Records are grouped by date and bucket of devices, and each group holds a map of the
devices seen. The first micro-batch that holds a device-day emits its kept record
(earliest arrival window, then smallest ts, then the tie fields, NULL last); later
batches emit nothing for it. The state store looks up single devices, so a batch costs
what its own devices cost, however many were seen. State has no timeout, so a record
days late still opens an unseen device-day. It is checkpointed with the query, so a
restart keeps it.

This is the path for sinks that cannot be read back. The table-backed job in
:mod:`.dau_job` stays in the JVM and is the default. Both need a state store or table of
their own; this job needs Spark's RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shoppulse.functions.timeparts import arrival_window
from shoppulse.operators.startup import parse_startup_logs
from shoppulse.schemas import DEVICE_DAY_COLUMNS, STARTUP_TIE_FIELDS
from shoppulse.sinks.device_days import DEVICE_DAY_TABLE
from shoppulse.sinks.storage import first_batch, overwrite_partitions, read_table
from shoppulse.sources.topics import read_topic_stream

OUTPUT_SCHEMA = (
    "mid string, uid string, appid string, area string, os string, ch string, type string, vs string, "
    "ts bigint, log_date date, log_hour string"
)
ORDER = ["arrival_window", "ts", *STARTUP_TIE_FIELDS]
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BUCKETS = 64


class FirstSeen(StatefulProcessor):
    """Emits a device-day's kept record once, in the first batch holding it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "mid string", "arrival_window bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        best = None
        for chunk in rows:
            # One row a device is held, however many records it sends. Strings sort by code
            # point (the same order as their UTF-8 bytes), NULL last.
            both = chunk if best is None else pd.concat([best, chunk], ignore_index=True)
            best = both.sort_values(ORDER, na_position="last", kind="mergesort").drop_duplicates("mid")
        if self.seen.exists():
            best = best[[not self.seen.containsKey((mid,)) for mid in best["mid"]]]
        for mid, window in zip(best["mid"], best["arrival_window"]):
            self.seen.updateValue((mid,), (int(window),))
        yield best[DEVICE_DAY_COLUMNS]

    def close(self) -> None:
        pass


def first_seen_stream(records: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Streaming device-days from streaming valid records.

    A checkpoint keeps to the number of ``buckets`` that it was made with.
    """
    return (
        records.withColumn("arrival_window", arrival_window(F.col("arrival_ts")))
        .select(*DEVICE_DAY_COLUMNS, "arrival_window", F.pmod(F.xxhash64("mid"), F.lit(buckets)).alias("bucket"))
        .groupBy("log_date", "bucket")
        .transformWithStateInPandas(FirstSeen(), OUTPUT_SCHEMA, "append", "none")
    )


def start_dedup_state_stream(
    spark: SparkSession, source: DataFrame | str, output_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emit device-days into ``(log_date, batch_id)`` partitions of a Parquet table.

    Each micro-batch overwrites only its own ``batch_id`` partitions, so a re-run batch (same
    state version, same rows) leaves the same table. A new checkpoint has seen nothing
    and emits device-days again, under numbers that no stored batch has.
    """
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source
    first = first_batch(spark, checkpoint_path, read_table(spark, output_path, DEVICE_DAY_TABLE))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(first + batch_id).cast("bigint"))
        overwrite_partitions(rows, output_path, ["log_date", "batch_id"])

    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        return (
            first_seen_stream(parse_startup_logs(stream))
            .writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_path)
            .outputMode("append")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    finally:
        spark.conf.set(STORE, before)
