"""Device-day stream with bounded state: event-time watermark, late rows dropped.

Records are grouped by device and UTC event day (a 1-day tumbling window on
``ts``) and each group keeps the record with the smallest ts (ties as in the
batch rule). With a watermark of ``delay`` behind the newest event seen, a
day's groups are emitted once the watermark passes the end of the day, and
their state is then dropped. Records older than the watermark are dropped too,
which is the price of bounded state: the unbounded job in :mod:`.dau_job`
counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.startup import parse_startup_logs
from shoppulse.schemas import DEVICE_DAY_COLUMNS, STARTUP_TIE_FIELDS
from shoppulse.sources.topics import read_topic_stream


def watermarked_device_days(records: DataFrame, delay: str = "2 hours") -> DataFrame:
    ordering = [F.col("ts")]
    for name in STARTUP_TIE_FIELDS:
        ordering += [F.col(name).isNull().alias(f"_{name}_null"), F.col(name)]
    kept = (
        records.withColumn("event_time", F.timestamp_millis("ts"))
        .withWatermark("event_time", delay)
        .groupBy("mid", F.window("event_time", "1 day").alias("day"))
        .agg(F.min(F.struct(*ordering, F.col("log_date"), F.col("log_hour"))).alias("_k"))
    )
    return kept.select(
        "mid",
        *[F.col(f"_k.{name}").alias(name) for name in STARTUP_TIE_FIELDS],
        F.col("_k.ts").alias("ts"),
        F.col("_k.log_date").alias("log_date"),
        F.col("_k.log_hour").alias("log_hour"),
    ).select(*DEVICE_DAY_COLUMNS)


def start_watermarked_stream(
    spark: SparkSession,
    source: DataFrame | str,
    output_path: str,
    checkpoint_path: str,
    delay: str = "2 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source
    return (
        watermarked_device_days(parse_startup_logs(stream), delay)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("log_date")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
