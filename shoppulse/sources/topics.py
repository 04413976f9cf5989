"""Landed message topics (start-up logs, new orders).

A topic lands as Parquet rows ``(kafka_partition, kafka_offset, arrival_ts,
value)``. A message can land more than once; all rows with the same
``(kafka_partition, kafka_offset)`` are copies of one message, and the message
arrived with its earliest copy.

With a Kafka connector on the classpath, :func:`read_kafka_stream` reads the
live topic into the same four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.schemas import TOPIC
from shoppulse.sinks.storage import is_file

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic with its declared schema."""
    return spark.read.schema(TOPIC).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming Parquet read of a folder, or of one file through its folder.

    The file source needs a folder, so a single file is read as its folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed topic with its declared schema."""
    return stream_parquet(spark, path, TOPIC, max_files_per_trigger)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The live topic in landed form. Needs the Spark Kafka connector."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest")
        .load()
        .select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    )


def earliest_copy(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per message key: ``arrival_ts`` and ``columns`` of its earliest copy.

    Use it after parsing and projecting, so the shuffle carries only the
    columns a report needs rather than the landed text. The aggregation is
    combined map-side.
    """
    best = F.min(F.struct("arrival_ts", *columns)).alias("_c")
    return rows.groupBy(*MESSAGE_KEY).agg(best).select(*MESSAGE_KEY, "_c.*")


def distinct_messages(landed: DataFrame) -> DataFrame:
    """One row per message: its earliest arrival and the value of that copy.

    One hash aggregation on the message key, combined map-side, so copies are
    folded before the shuffle.
    """
    return landed.groupBy(*MESSAGE_KEY).agg(
        F.min("arrival_ts").alias("arrival_ts"),
        F.min_by("value", "arrival_ts").alias("value"),
    )
