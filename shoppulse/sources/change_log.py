"""The shop database's change log, landed as one row per log entry.

Entries carry ``seq`` (log position), ``db``, ``tbl``, ``entry_type``,
``event_type``, ``execute_ts`` and ``rows``: one element per changed row with
its after-image as (name, value) pairs. An entry can land more than once with
the same ``seq``; all such rows are one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.schemas import CHANGE_ENTRY
from shoppulse.sources.topics import stream_parquet

ENTRY_COLUMNS = ["seq", "db", "tbl", "entry_type", "event_type", "execute_ts"]


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGE_ENTRY).parquet(path)


def read_change_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, path, CHANGE_ENTRY, max_files_per_trigger)


def subscribe(entries: DataFrame, database: str) -> DataFrame:
    """Entries of one database (exact, case-sensitive), one row per ``seq``.

    On a stream the ``seq`` dedup keeps state per entry; the entries of one
    ``seq`` are whole copies, so any one of them may stand for the entry.
    """
    return (
        entries.where(F.col("db") == F.lit(database))
        .dropDuplicates(["seq"])
        .withColumn("n_rows", F.size("rows"))
    )
