"""Dashboard reports for a date: key figures and today-versus-yesterday hours.

They read one or two date partitions of the stored device-day, first-day and order
tables (:mod:`shoppulse.plans.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import metrics
from shoppulse.operators import reports as ops
from shoppulse.plans import devices, orders
from shoppulse.sinks.device_days import read_device_days
from shoppulse.sinks.first_days import first_seen_on
from shoppulse.sinks.order_table import read_orders

DEFAULT_DATE = "2026-03-15"


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.report_dates(devices.landed_startup_records(spark, data_dir), "log_date")


def _two_days(frame: DataFrame, column: str, date) -> DataFrame:
    day = F.lit(date).cast("date")
    return frame.where(F.col(column).isin(day, F.date_sub(day, 1)))


def _dau_hours(spark: SparkSession, data_dir: str, date) -> DataFrame:
    """First-seen hours of the date and the day before."""
    device_days = read_device_days(spark, devices.stored_device_days(spark, data_dir))
    hourly = metrics.dau_hourly(_two_days(device_days, "log_date", date))
    return ops.today_vs_yesterday(hourly, "log_date", "log_hour", "ct", date)


def _gmv_hours(spark: SparkSession, data_dir: str, date) -> DataFrame:
    day = F.lit(date).cast("date")
    current = read_orders(spark, orders.stored_orders(spark, data_dir), dates=[day, F.date_sub(day, 1)])
    return ops.today_vs_yesterday(metrics.gmv_hourly(current), "create_date", "create_hour", "sum_amount", date)


def realtime_total(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Key figures: active devices, new devices and order amount of the date."""
    device_days = read_device_days(spark, devices.stored_device_days(spark, data_dir))
    active = device_days.where(F.col("log_date") == F.lit(date).cast("date"))
    new = first_seen_on(spark, devices.stored_first_days(spark, data_dir), date)
    current = read_orders(spark, orders.stored_orders(spark, data_dir), date)
    return ops.key_figures(active, new, current)


def realtime_hours_dau(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return _dau_hours(spark, data_dir, date).select("hour", "yesterday", "today")


def realtime_hours_gmv(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return _gmv_hours(spark, data_dir, date).select("hour", "yesterday", "today")


def hourly_zero_fill(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return ops.zero_filled(spark, _dau_hours(spark, data_dir, date), _gmv_hours(spark, data_dir, date))


def hour_rows_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    device_days = read_device_days(spark, devices.stored_device_days(spark, data_dir))
    return ops.hour_map(metrics.dau_hourly(device_days), "log_date", "log_hour", "ct")


def report_to_json(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return ops.report_json(
        realtime_total(spark, data_dir, date),
        _dau_hours(spark, data_dir, date),
        _gmv_hours(spark, data_dir, date),
        date,
    )


def dashboard_refresh(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Key figures and four zero-filled 24-hour series in one row."""
    return ops.dashboard(realtime_total(spark, data_dir, date), hourly_zero_fill(spark, data_dir, date), date)


def order_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each date's signed-in users who placed an order on that date."""
    current = read_orders(spark, orders.stored_orders(spark, data_dir))
    return metrics.order_conversion(devices.landed_startup_records(spark, data_dir), current)
