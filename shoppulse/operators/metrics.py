"""Daily and hourly metrics over the device-day and order tables.

Device-days are already one row per (mid, log_date), so DAU is ``count(*)``,
not a distinct count. Money is summed as DECIMAL and converted to double only
at the end, so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def dau_total(device_days: DataFrame) -> DataFrame:
    """Active devices per date."""
    return device_days.groupBy("log_date").agg(F.count("*").alias("dau"))


def dau_hourly(device_days: DataFrame) -> DataFrame:
    """Device-days per date and the hour of their kept record."""
    return device_days.groupBy("log_date", "log_hour").agg(F.count("*").alias("ct"))


def new_devices(device_days: DataFrame) -> DataFrame:
    """Devices whose first active date is that date.

    ``device_days`` holds (mid, log_date) pairs (records or device-days; only
    the distinct pairs matter). Every date present gets a row, with 0 when no
    device is new. A device has at most one row per date when its first is sought.
    """
    days = device_days.select("mid", "log_date").distinct()
    first = F.min("log_date").over(Window.partitionBy("mid"))
    return days.withColumn("_first", first).groupBy("log_date").agg(
        F.count_if(F.col("log_date") == F.col("_first")).alias("new_devices")
    )


def dau_total_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per date.

    With a relative standard deviation of 1% the estimate stays within 3%
    (three deviations); it is capped by the date's record count.
    """
    return records.groupBy("log_date").agg(
        F.least(F.approx_count_distinct("mid", rsd), F.count("*")).cast("bigint").alias("dau_est")
    )


def gmv_total(orders: DataFrame) -> DataFrame:
    """Exact order amount per creation date (NULL when every amount is NULL)."""
    return orders.groupBy("create_date").agg(F.sum("total_amount").cast("double").alias("gmv"))


def gmv_hourly(orders: DataFrame) -> DataFrame:
    """Exact order amount per creation date and hour."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.sum("total_amount").cast("double").alias("sum_amount")
    )


def hourly_activity(records: DataFrame) -> DataFrame:
    """Starts, devices active in the hour and devices active so far that day, per date and hour.

    ``records`` holds one row per start-up message. A busy device is folded to one row an hour
    before any window, so a device has at most 24 rows a day there.
    """
    hours = records.groupBy("log_date", "mid", "log_hour").agg(F.count("*").alias("starts"))
    first = F.min("log_hour").over(Window.partitionBy("log_date", "mid"))
    counted = hours.withColumn("first_hour", first).groupBy("log_date", "log_hour").agg(
        F.sum("starts").alias("starts"), F.count("*").alias("active_devices"),
        F.count_if(F.col("log_hour") == F.col("first_hour")).alias("new_today"),
    )
    so_far = F.sum("new_today").over(Window.partitionBy("log_date").orderBy("log_hour"))
    return counted.withColumn("devices_so_far", so_far).drop("new_today")


def next_day_retention(device_days: DataFrame) -> DataFrame:
    """Devices per date, and how many of them are active again on the next date.

    Each device-day counts for its own date and, as a visit, for the date before.
    """
    days = device_days.select(
        "mid", F.expr("stack(2, log_date, true, date_sub(log_date, 1), false) as (log_date, own)")
    )
    per_device = days.groupBy("log_date", "mid").agg(F.max("own").alias("active"), F.min("own").alias("alone"))
    counted = per_device.where("active").groupBy("log_date").agg(
        F.count("*").alias("devices"), F.count_if(~F.col("alone")).alias("retained")
    )
    return counted.withColumn("retention", F.col("retained") / F.col("devices"))


def rolling_actives(device_days: DataFrame, widths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct devices active in the last ``widths`` days, as of each date with a device-day.

    An active date counts for the dates from itself up to the device's next active date,
    but no further than the width. Only the two ends of that span are counted, so device-days
    are never copied to all the dates they count for. Running sums over the dates give the figures.
    """
    days = device_days.select("mid", "log_date").distinct()
    following = F.lead("log_date").over(Window.partitionBy("mid").orderBy("log_date"))
    names = [f"active_{width}d" for width in widths]
    starts = F.struct(F.col("log_date").alias("day"), F.lit(True).alias("seen"), *[F.lit(1).alias(n) for n in names])
    ends = [
        F.struct(
            F.least("next_date", F.date_add("log_date", width)).alias("day"), F.lit(False).alias("seen"),
            *[F.lit(-1).alias(n) if n == name else F.lit(0).alias(n) for n in names],
        )
        for name, width in zip(names, widths, strict=True)
    ]
    changes = days.withColumn("next_date", following).select(F.inline(F.array(starts, *ends)))
    per_day = changes.groupBy("day").agg(F.max("seen").alias("seen"), *[F.sum(n).alias(n) for n in names])
    # One row per date from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select(F.col("day").alias("log_date"), "seen", *[F.sum(n).over(so_far).alias(n) for n in names])
    return totals.where("seen").drop("seen")


def day_over_day(active: DataFrame, new: DataFrame, amounts: DataFrame) -> DataFrame:
    """Key figures of every date, with the change from the previous calendar day in percent.

    Takes (log_date, dau), (log_date, new_devices) and (create_date, gmv), one row per date
    each. A change is NULL where there is nothing to compare with.
    """
    figures = (
        active.join(new, "log_date", "left").withColumnRenamed("log_date", "report_date")
        .join(amounts.withColumnRenamed("create_date", "report_date"), "report_date", "full")
        .select(
            "report_date", F.coalesce("dau", F.lit(0)).alias("dau"), F.coalesce("new_devices", F.lit(0)).alias("new_mid"),
            F.col("gmv").alias("order_amount"),
        )
    )
    by_date = Window.orderBy("report_date")
    adjacent = F.lag("report_date").over(by_date) == F.date_sub("report_date", 1)

    def change(name: str) -> Column:
        before = F.when(adjacent, F.lag(name).over(by_date))
        return F.try_divide(100 * (F.col(name) - before), before).cast("double").alias(f"{name}_change")

    return figures.select("*", *[change(name) for name in ("dau", "new_mid", "order_amount")])


def order_conversion(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Signed-in users per date, and how many of them placed an order on that date.

    ``records`` are start-up records; without a ``uid`` no one was signed in.
    """
    users = records.where("uid != ''").select("log_date", "uid").distinct()
    buyers = orders.select(F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"), F.lit(True).alias("bought")).distinct()
    counted = users.join(buyers, ["log_date", "uid"], "left").groupBy("log_date").agg(
        F.count("*").alias("users"), F.count("bought").alias("buyers")
    )
    return counted.withColumn("conversion", F.col("buyers") / F.col("users"))
