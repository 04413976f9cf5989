"""Plain string records with no key: a text folder or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_text_records(values: DataFrame, path: str) -> None:
    """One record per line. JSON text never holds a raw line break, so each
    value stays one line."""
    values.select("value").write.mode("errorifexists").text(path)


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def write_kafka_records(values: DataFrame, servers: str, topic: str) -> None:
    """Publish each value with no key. Needs the Spark Kafka connector."""
    (
        values.selectExpr("CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
