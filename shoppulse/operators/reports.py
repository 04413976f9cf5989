"""Dashboard shaping: key figures, today-versus-yesterday hours, JSON payloads.

Full data is folded once, into 3 figures and at most 2 x 24 hours per series. These stay
DataFrames, so that one report is one Spark plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KPI_NAMES = [
    ("dau", "Daily active devices"),
    ("new_mid", "New devices"),
    ("order_amount", "Order amount"),
]
SERIES = ["dau", "order_amount"]
DAYS = ["today", "yesterday"]


def _date(value) -> Column:
    return F.lit(value).cast("date") if not isinstance(value, Column) else value


def report_dates(dates: DataFrame, column: str = "log_date") -> DataFrame:
    """Each date with the calendar day before it."""
    return dates.select(F.col(column).alias("report_date")).distinct().select(
        "report_date", F.date_sub("report_date", 1).alias("previous_date")
    )


def today_vs_yesterday(hourly: DataFrame, date_col: str, hour_col: str, value_col: str, date) -> DataFrame:
    """Hours present on ``date`` or the day before, with both days' values.

    One pass over the two days (a date filter the scan can prune on) and a
    conditional aggregate per hour.
    """
    today = _date(date)
    yesterday = F.date_sub(today, 1)
    two_days = hourly.where(F.col(date_col).isin(today, yesterday))
    return two_days.groupBy(F.col(hour_col).alias("hour")).agg(
        F.max(F.when(F.col(date_col) == yesterday, F.col(value_col))).alias("yesterday"),
        F.max(F.when(F.col(date_col) == today, F.col(value_col))).alias("today"),
    )


def zero_filled(spark: SparkSession, dau_hours: DataFrame, gmv_hours: DataFrame) -> DataFrame:
    """96 rows: series x day x hour, missing hours and NULL sums as 0.

    ``dau_hours`` and ``gmv_hours`` are the two-day frames of
    :func:`today_vs_yesterday` (at most 24 rows each).
    """
    long = None
    for series, frame in (("dau", dau_hours), ("order_amount", gmv_hours)):
        part = frame.select(
            F.lit(series).alias("series"),
            "hour",
            F.col("today").cast("double").alias("today"),
            F.col("yesterday").cast("double").alias("yesterday"),
        )
        long = part if long is None else long.unionByName(part)
    long = long.select(
        "series", "hour", F.expr("stack(2, 'today', today, 'yesterday', yesterday) AS (day, value)")
    )
    # Row i of the grid is series i // 48, day (i // 24) % 2, hour i % 24.
    grid = spark.range(96).select(
        F.element_at(F.array(*[F.lit(s) for s in SERIES]), (F.col("id") / 48).cast("int") + 1).alias("series"),
        F.element_at(F.array(*[F.lit(d) for d in DAYS]), (F.col("id") / 24).cast("int") % 2 + 1).alias("day"),
        F.lpad((F.col("id") % 24).cast("string"), 2, "0").alias("hour"),
    )
    # ``long`` holds at most 2 series x 2 days x 24 hours = 96 rows.
    return grid.join(F.broadcast(long), ["series", "day", "hour"], "left").select(
        "series", "day", "hour", F.coalesce("value", F.lit(0.0)).alias("value")
    )


def hour_map(hourly: DataFrame, date_col: str, hour_col: str, value_col: str) -> DataFrame:
    """Per date, a map of hour -> value over the hours present (at most 24)."""
    return hourly.groupBy(date_col).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(hour_col), F.col(value_col)))).alias("hours")
    )


def _day_map(part: str, day: str) -> Column:
    """Map hour -> value of one day of one series, over non-NULL values."""
    entries = F.collect_list(
        F.when((F.col("part") == part) & F.col(day).isNotNull(), F.struct(F.col("hour"), F.col(day)))
    )
    return F.map_from_entries(entries)


def report_json(totals: DataFrame, dau_hours: DataFrame, gmv_hours: DataFrame, date) -> DataFrame:
    """One row: the key-figure list and both hourly series as JSON text.

    The three inputs are stacked into one small frame and folded by a single
    aggregate, so the payload is one row by construction.
    """
    none = F.lit(None)
    stacked = (
        totals.select(
            F.lit("totals").alias("part"), "pos", "id", "name", "value",
            none.cast("string").alias("hour"), none.cast("double").alias("yesterday"),
            none.cast("double").alias("today"),
        )
        .unionByName(
            dau_hours.select(
                F.lit("dau").alias("part"), none.cast("int").alias("pos"), none.cast("string").alias("id"),
                none.cast("string").alias("name"), none.cast("double").alias("value"), "hour",
                F.col("yesterday").cast("double").alias("yesterday"), F.col("today").cast("double").alias("today"),
            )
        )
        .unionByName(
            gmv_hours.select(
                F.lit("gmv").alias("part"), none.cast("int").alias("pos"), none.cast("string").alias("id"),
                none.cast("string").alias("name"), none.cast("double").alias("value"), "hour",
                F.col("yesterday").cast("double").alias("yesterday"), F.col("today").cast("double").alias("today"),
            )
        )
    )
    totals_list = F.transform(
        F.sort_array(F.collect_list(F.when(F.col("part") == "totals", F.struct("pos", "id", "name", "value")))),
        lambda r: F.struct(r["id"].alias("id"), r["name"].alias("name"), r["value"].alias("value")),
    )

    def series(part: str, value_type: str) -> Column:
        return F.to_json(
            F.struct(
                _day_map(part, "yesterday").cast(f"map<string,{value_type}>").alias("yesterday"),
                _day_map(part, "today").cast(f"map<string,{value_type}>").alias("today"),
            )
        )

    return stacked.agg(
        _date(date).alias("report_date"),
        F.to_json(totals_list, {"ignoreNullFields": "false"}).alias("totals_json"),
        series("dau", "bigint").alias("dau_hours_json"),
        series("gmv", "double").alias("gmv_hours_json"),
    )


def key_figures(active: DataFrame, new: DataFrame, orders: DataFrame) -> DataFrame:
    """The three key figures of a date, as rows in fixed order.

    ``active`` and ``new`` hold one row per device, ``orders`` one per order of the date. The
    amount is NULL without any order that has one.
    """
    values = [
        active.agg(F.count("*").cast("double").alias("value")),
        new.agg(F.count("*").cast("double").alias("value")),
        orders.agg(F.sum("total_amount").cast("double").alias("value")),
    ]
    rows = [
        value.select(F.lit(pos).alias("pos"), F.lit(kpi).alias("id"), F.lit(name).alias("name"), "value")
        for pos, ((kpi, name), value) in enumerate(zip(KPI_NAMES, values, strict=True), 1)
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def dashboard(figures: DataFrame, points: DataFrame, date) -> DataFrame:
    """One row with every dashboard number, from 3 key figures and 96 points.

    ``figures`` is :func:`key_figures` and ``points`` is :func:`zero_filled`. Element i of
    a series is hour i.
    """
    stacked = figures.select("id", F.lit(None).cast("string").alias("day"), F.lit(None).cast("string").alias("hour"), "value")
    stacked = stacked.unionByName(points.select(F.col("series").alias("id"), "day", "hour", "value"))

    def figure(name: str) -> Column:
        return F.max(F.when((F.col("id") == name) & F.col("day").isNull(), F.col("value")))

    def series(name: str, day: str) -> Column:
        chosen = (F.col("id") == name) & (F.col("day") == day)
        hours = F.sort_array(F.collect_list(F.when(chosen, F.struct("hour", "value"))))
        return F.transform(hours, lambda point: point["value"])

    return stacked.agg(
        _date(date).alias("report_date"),
        figure("dau").cast("bigint").alias("dau"),
        figure("new_mid").cast("bigint").alias("new_mid"),
        figure("order_amount").alias("order_amount"),
        series("dau", "today").cast("array<bigint>").alias("dau_today"),
        series("dau", "yesterday").cast("array<bigint>").alias("dau_yesterday"),
        series("order_amount", "today").alias("gmv_today"),
        series("order_amount", "yesterday").alias("gmv_yesterday"),
    )
