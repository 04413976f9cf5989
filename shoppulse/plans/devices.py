"""Active-device jobs and reports over landed start-up messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import dedup, metrics
from shoppulse.operators.startup import PARSED_COLUMNS, classify_startup, rejected_startup
from shoppulse.operators.startup import parse_startup_logs as parse_messages
from shoppulse.plans import table_path
from shoppulse.plans.tables import stored_table
from shoppulse.schemas import DEVICE_DAY_COLUMNS
from shoppulse.session import new_run_dir
from shoppulse.sinks.device_days import STORED_COLUMNS, read_device_days, scan_device_days
from shoppulse.sinks.first_days import update_first_days
from shoppulse.sinks.quarantine import fold_copies, read_quarantine
from shoppulse.sinks.seen_set import read_seen_set, update_seen_set
from shoppulse.sinks.storage import COMPACTED_BATCH, overwrite_partitions
from shoppulse.sources.topics import earliest_copy, read_topic
from shoppulse.streaming.dau_job import start_dau_stream


def landed_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "startup_msgs"))


def startup_messages(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per start-up message, valid or not: its earliest arrival,
    ``reason`` and the given parsed ``columns``."""
    classified = classify_startup(landed_startup(spark, data_dir))
    return earliest_copy(classified, ["reason", *columns])


def landed_startup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of every landed copy. Copies repeat a record exactly, so
    rules that only pick or count records need not fold them first."""
    return parse_messages(landed_startup(spark, data_dir))


def startup_records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid records, one per message, with the message's earliest arrival.

    Records are parsed first and copies folded after, on the needed columns.
    """
    fields = columns or [c for c in PARSED_COLUMNS if c not in ("kafka_partition", "kafka_offset", "arrival_ts")]
    return earliest_copy(landed_startup_records(spark, data_dir), fields)


def parse_startup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return startup_records(spark, data_dir)


def reject_startup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected messages to a quarantine table and read it back."""
    path = f"{new_run_dir(spark, 'startup-quarantine')}/quarantine"
    rejected = fold_copies(rejected_startup(classify_startup(landed_startup(spark, data_dir))))
    overwrite_partitions(rejected.withColumn("batch_id", F.lit(0).cast("bigint")), path, ["batch_id"])
    return read_quarantine(spark, path)


def epoch_to_date_hour(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    records = parse_messages(landed_startup(spark, data_dir), tz)
    return earliest_copy(records, ["ts", "log_date", "log_hour"]).select(
        "kafka_partition", "kafka_offset", "ts", "log_date", "log_hour"
    )


def first_per_device_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.first_per_device_day(landed_startup_records(spark, data_dir))


def first_seen_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device-day table the streaming job stores, computed in one batch."""
    return dedup.first_seen_device_days(landed_startup_records(spark, data_dir))


def stored_device_days(spark: SparkSession, data_dir: str) -> str:
    """The path of the device-day table over the landed topic."""

    def build(spark: SparkSession, data_dir: str, path: str) -> None:
        rows = first_seen_device_days(spark, data_dir).select(*STORED_COLUMNS, "log_date")
        rows = rows.withColumn("batch_id", F.lit(COMPACTED_BATCH).cast("bigint"))
        overwrite_partitions(rows, path, ["log_date", "batch_id"])

    return stored_table(spark, data_dir, "device-days", ["startup_msgs"], build)


def stored_first_days(spark: SparkSession, data_dir: str) -> str:
    """The path of the table of first active dates over the landed topic."""

    def build(spark: SparkSession, data_dir: str, path: str) -> None:
        update_first_days(spark, path, read_device_days(spark, stored_device_days(spark, data_dir)), COMPACTED_BATCH)

    return stored_table(spark, data_dir, "first-days", ["startup_msgs"], build)


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    device_days = landed_startup_records(spark, data_dir).select("mid", "log_date").distinct()
    return metrics.dau_total(device_days)


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dau_hourly(first_seen_device_days(spark, data_dir))


def dau_hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dau_hourly(first_per_device_day(spark, data_dir))


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.new_devices(landed_startup_records(spark, data_dir))


def dau_total_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dau_total_approx(startup_records(spark, data_dir, ["mid", "log_date"]))


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.late_device_days(first_seen_device_days(spark, data_dir))


def filter_unseen_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    records = startup_records(spark, data_dir, ["mid", "log_date", "ts"])
    return dedup.filter_unseen_devices(records).select(
        "kafka_partition", "kafka_offset", "arrival_window", "mid", "log_date", "ts"
    )


def seen_set_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every device-day's first window to a stored seen set; read it back."""
    path = f"{new_run_dir(spark, 'seen-set')}/seen"
    update_seen_set(spark, path, dedup.first_windows(landed_startup_records(spark, data_dir)))
    return read_seen_set(spark, path)


def dedup_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = startup_messages(spark, data_dir, ["mid", "log_date"])
    return dedup.dedup_stage_counts(messages, messages.where(F.col("reason").isNull()))


def run_dau_stream(spark: SparkSession, data_dir: str) -> str:
    """Run the streaming job over the landed topic until it is drained.

    Returns the run folder, which holds ``device_days`` and ``quarantine``.
    """
    run = new_run_dir(spark, "stream-dau")
    query = start_dau_stream(
        spark,
        table_path(data_dir, "startup_msgs"),
        f"{run}/device_days",
        f"{run}/quarantine",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return run


def stream_dau_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dau_stream(spark, data_dir)
    return read_device_days(spark, f"{run}/device_days").select(*DEVICE_DAY_COLUMNS)


def sink_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dau_job(spark, data_dir)


def scan_active_devices_by_date(spark: SparkSession, data_dir: str, date: str = "2026-03-15") -> DataFrame:
    run = run_dau_stream(spark, data_dir)
    return scan_device_days(spark, f"{run}/device_days", date)


def dau_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per date by the channel and OS of their first-seen record."""
    return first_seen_device_days(spark, data_dir).groupBy("log_date", "ch", "os").agg(F.count("*").alias("dau"))


def dau_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per date by the app version of their first-seen record."""
    device_days = read_device_days(spark, stored_device_days(spark, data_dir))
    return device_days.groupBy("log_date", "vs").agg(F.count("*").alias("dau"))


def retention_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each date's devices that come back on the next date."""
    return metrics.next_day_retention(read_device_days(spark, stored_device_days(spark, data_dir)))


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices active on each date, in the 7 days up to it and in the 28 days up to it."""
    return metrics.rolling_actives(read_device_days(spark, stored_device_days(spark, data_dir)))


def startup_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """App starts, active devices and devices so far that day, per date and hour."""
    return metrics.hourly_activity(startup_records(spark, data_dir, ["mid", "log_date", "log_hour"]))
