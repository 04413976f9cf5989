"""Compaction of the per-batch pieces of the device-day and order tables.

Streaming jobs add one ``batch_id`` folder per date and micro-batch, which
means many small files. Compaction rewrites each date into a few files of a
bounded size, under a ``batch_id`` folder numbered below every micro-batch. All
micro-batches (which look up ``batch_id < current``) then see every stored row, also
the last one if it runs again. The order table is also reduced to the newest
version per id, tombstones dropped. Only dates with pieces of micro-batches are
rewritten, or those of a given list.

Each date is written completely into a staging folder first and then swapped
in by two folder renames (old out, new in), so a reader sees the old or the
new content of a date, never a mix of both. Between the two renames a date is
briefly absent; an atomic swap needs a table format with a transaction log. A
compaction that stopped between the renames is completed by the next one,
which puts the staged (or else the replaced) folder back in place. The folders
a compaction replaces are removed only after the new ones are in place, and
compaction must not run while a micro-batch writes the same dates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.plans import devices, orders
from shoppulse.schemas import DEVICE_DAY_COLUMNS
from shoppulse.session import materialize
from shoppulse.sinks.device_days import DEVICE_DAY_TABLE, read_device_days
from shoppulse.sinks.device_days import STORED_COLUMNS as DEVICE_STORED
from shoppulse.sinks.order_index import INDEX_COLUMNS, ORDER_INDEX, newest
from shoppulse.sinks.order_table import DATA_COLUMNS as ORDER_STORED
from shoppulse.sinks.order_table import ORDER_TABLE, index_path, read_orders, resolve_current
from shoppulse.sinks.storage import COMPACTED_BATCH, delete_own, exists, list_dirs, read_folders, rename

ROWS_PER_FILE = 2_000_000


def _files_per_date(rows: DataFrame, date_col: str, rows_per_file: int) -> DataFrame:
    """Number of output files for each date (one row per date)."""
    return rows.groupBy(date_col).agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(rows_per_file))).cast("int").alias("_files")
    )


def finish_interrupted(spark: SparkSession, table: str) -> list[str]:
    """Put back any date folder an interrupted compaction left swapped out.

    Only renames: the staged folder if that date was fully staged, else the
    replaced one. Returns the date folders restored.
    """
    restored = []
    for name in list_dirs(spark, table):
        if not name.startswith("_replaced-"):
            continue
        staging = f"{table}/_staging-{name[len('_replaced-'):]}"
        for folder in list_dirs(spark, f"{table}/{name}"):
            if exists(spark, f"{table}/{folder}"):
                continue
            source = f"{staging}/{folder}" if exists(spark, f"{staging}/{folder}") else f"{table}/{name}/{folder}"
            rename(spark, source, f"{table}/{folder}")
            restored.append(folder)
    return restored


def replace_dates(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    date_col: str,
    columns: list[str],
    key: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[str]:
    """Write ``rows`` per date into staging, then swap each date folder in.

    Every date present in ``rows`` is replaced as a whole (all its batch
    pieces); other dates are left alone. Returns the swapped date folder names.
    """
    finish_interrupted(spark, table)
    token = uuid.uuid4().hex[:12]
    staging = f"{table}/_staging-{token}"
    replaced = f"{table}/_replaced-{token}"
    # One row per date: small, so the planner broadcasts it on its own.
    sized = rows.join(_files_per_date(rows, date_col, rows_per_file), date_col)
    bucket = F.pmod(F.xxhash64(F.col(key)), F.col("_files"))
    out = (
        sized.withColumn("_bucket", bucket)
        .repartition(date_col, "_bucket")
        .select(*columns, date_col, F.lit(COMPACTED_BATCH).cast("bigint").alias("batch_id"))
    )
    out.write.mode("errorifexists").partitionBy(date_col, "batch_id").parquet(staging)
    swapped = [d for d in list_dirs(spark, staging) if d.startswith(f"{date_col}=")]
    for folder in swapped:
        if exists(spark, f"{table}/{folder}"):
            rename(spark, f"{table}/{folder}", f"{replaced}/{folder}")
        rename(spark, f"{staging}/{folder}", f"{table}/{folder}")
    delete_own(spark, replaced)
    delete_own(spark, staging)
    return swapped


def dates_to_compact(spark: SparkSession, table: str, date_col: str) -> list[str]:
    """Dates with rows outside the compacted folder, by the folder names alone."""
    finish_interrupted(spark, table)
    folders = [name for name in list_dirs(spark, table) if name.startswith(f"{date_col}=")]
    compacted = [f"batch_id={COMPACTED_BATCH}"]
    return [name.split("=", 1)[1] for name in folders if list_dirs(spark, f"{table}/{name}") != compacted]


def compact_device_days(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE, dates: list | None = None
) -> list[str]:
    """Rewrite dates of the device-day table into few files."""
    dates = dates_to_compact(spark, table, "log_date") if dates is None else dates
    stored = read_folders(spark, table, DEVICE_DAY_TABLE, [f"log_date={day}" for day in dates])
    return replace_dates(spark, table, materialize(stored), "log_date", DEVICE_STORED, "mid", rows_per_file)


def compact_orders(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE, dates: list | None = None
) -> list[str]:
    """Rewrite dates of the order table: newest version per id, few files."""
    dates = dates_to_compact(spark, table, "create_date") if dates is None else dates
    versions = read_folders(spark, table, ORDER_TABLE, [f"create_date={day}" for day in dates])
    current = resolve_current(versions.drop("batch_id"))
    rows = materialize(current.select(*ORDER_STORED, "create_date"))
    compact_order_index(spark, index_path(table), rows_per_file)
    return replace_dates(spark, table, rows, "create_date", ORDER_STORED, "id", rows_per_file)


def compact_order_index(spark: SparkSession, index: str, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Reduce the index of current versions to one entry per order."""
    blocks = dates_to_compact(spark, index, "id_block")
    entries = read_folders(spark, index, ORDER_INDEX, [f"id_block={block}" for block in blocks])
    return replace_dates(spark, index, materialize(newest(entries)), "id_block", INDEX_COLUMNS, "id", rows_per_file)


def dau_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the start-up topic into the device-day table, then compact it."""
    run = devices.run_dau_stream(spark, data_dir)
    compact_device_days(spark, f"{run}/device_days")
    return read_device_days(spark, f"{run}/device_days").select(*DEVICE_DAY_COLUMNS)


def order_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topic into the order table, then compact it."""
    run = orders.run_order_stream(spark, data_dir)
    compact_orders(spark, f"{run}/orders")
    return read_orders(spark, f"{run}/orders").select(*orders.UPSERT_VIEW)
