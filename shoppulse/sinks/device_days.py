"""The device-day table: one row per (mid, log_date), the day's kept record.

Layout: ``<table>/log_date=D/batch_id=B/``. A micro-batch writes only its own
``batch_id`` partitions, with dynamic overwrite, and its seen-set lookup reads
only batches before it. Writing a batch again therefore reproduces the same
partitions, and a device-day is stored once. The table is also the seen set:
there is no second store to keep in step with it.

The kept record is the first by (arrival window, ts, tie fields). A device-day
stored by an earlier batch normally wins, as its window is earlier. When a
trigger splits one 3-second window across two micro-batches, the later batch
can hold a better record of the same window; it then replaces the stored one
inside the earlier batch's partition, so the table does not depend on where
micro-batches start and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.schemas import DEVICE_DAY_COLUMNS, STARTUP_TEXT_FIELDS, STARTUP_TIE_FIELDS
from shoppulse.session import materialize
from shoppulse.sinks.storage import overwrite_partitions, read_folders, read_table

DEVICE_DAY_TABLE = T.StructType(
    [T.StructField(name, T.StringType()) for name in STARTUP_TEXT_FIELDS]
    + [
        T.StructField("ts", T.LongType()),
        T.StructField("log_hour", T.StringType()),
        T.StructField("arrival_window", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
STORED_COLUMNS = [f.name for f in DEVICE_DAY_TABLE.fields if f.name not in ("log_date", "batch_id")]


def read_device_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, all columns including ``batch_id``."""
    return read_table(spark, path, DEVICE_DAY_TABLE)


def scan_device_days(spark: SparkSession, path: str, date) -> DataFrame:
    """One day of the table; the date filter prunes to that day's folders."""
    return read_device_days(spark, path).where(F.col("log_date") == F.lit(date).cast("date")).select(
        *DEVICE_DAY_COLUMNS
    )


def batch_dates(df: DataFrame, column: str) -> list:
    """Distinct dates of a micro-batch: a short list, one entry per day touched."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def _order(prefix: str = "") -> Column:
    """Ordering struct of a kept record: window, ts, then nulls-last tie fields."""
    fields = [F.col(f"{prefix}arrival_window"), F.col(f"{prefix}ts")]
    for name in STARTUP_TIE_FIELDS:
        fields += [F.col(f"{prefix}{name}").isNull(), F.col(f"{prefix}{name}")]
    return F.struct(*fields)


def store_first_seen(spark: SparkSession, path: str, candidates: DataFrame, batch_id: int, dates: list) -> None:
    """Store the batch's device-days that beat what earlier batches stored.

    ``candidates`` holds one kept record per device-day of this batch. Only the
    folders of ``dates`` are opened.
    """
    earlier = read_folders(spark, path, DEVICE_DAY_TABLE, [f"log_date={day}" for day in dates]).where(
        F.col("batch_id") < F.lit(batch_id)
    )
    stored = earlier.select(
        "mid", "log_date", _order().alias("_stored_order"), F.col("batch_id").alias("_stored_batch")
    )
    compared = candidates.join(stored, ["mid", "log_date"], "left")
    wins = F.col("_stored_order").isNull() | (_order() < F.col("_stored_order"))
    winners = compared.where(wins).persist()
    replacing = winners.where(F.col("_stored_batch").isNotNull())
    pieces = [(r[0], r[1]) for r in replacing.select("log_date", "_stored_batch").distinct().collect()]
    if pieces:
        _replace_in_place(path, earlier, replacing, pieces)
    fresh = winners.where(F.col("_stored_batch").isNull())
    out = fresh.select(*STORED_COLUMNS, "log_date", F.lit(batch_id).cast("bigint").alias("batch_id"))
    overwrite_partitions(out, path, ["log_date", "batch_id"])
    winners.unpersist()


def _replace_in_place(path: str, earlier: DataFrame, replacing: DataFrame, pieces: list) -> None:
    """Swap replaced device-days for their better records inside the earlier
    batches' partitions that held them.

    Rare: only a window split across micro-batches leads here, and only the
    partitions holding such a device-day are read and rewritten. A piece keeps
    its row count, and a replay of the batch finds the better record stored.
    """
    in_pieces = F.lit(False)
    for day, batch in pieces:
        in_pieces = in_pieces | ((F.col("log_date") == F.lit(day)) & (F.col("batch_id") == F.lit(batch)))
    better = replacing.select(*STORED_COLUMNS, "log_date", F.col("_stored_batch").alias("batch_id"))
    keys = better.select("mid", "log_date", "batch_id")
    others = earlier.where(in_pieces).join(keys, ["mid", "log_date", "batch_id"], "left_anti")
    # The rewrite replaces partitions this plan reads: materialise it first.
    rewritten = materialize(others.select(*STORED_COLUMNS, "log_date", "batch_id").unionByName(better))
    overwrite_partitions(rewritten, path, ["log_date", "batch_id"])
