"""Device-day dedup: which start-up record counts a device for a day.

Two rules pick the kept record of a device-day ``(mid, log_date)``:

- batch rule (:func:`first_per_device_day`): the smallest ``ts``;
- streaming rule (:func:`first_seen_device_days`): the earliest arrival window
  (3-second micro-batch) holding the device-day, then the smallest ``ts``.
  A later window never replaces a kept row, even with a smaller ``ts``.

Remaining ties go to the smallest uid, appid, area, os, ch, type, vs in binary
string order with NULL last. Both rules are a ``min`` over an ordering struct,
grouped by device-day: a hash aggregation combined map-side, so a device that
sends a tenth of all messages is reduced to one row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.timeparts import arrival_window, utc_date_of
from shoppulse.schemas import DEVICE_DAY_COLUMNS, STARTUP_TIE_FIELDS
from shoppulse.sources.topics import MESSAGE_KEY

DEVICE_DAY = ["mid", "log_date"]
# Leading columns of the order of records, and the further columns that are kept.
STREAMING_RULE = ["arrival_window"], ["log_hour", "arrival_ts"]


def tie_order() -> list[Column]:
    """Struct fields that order records of equal ``ts``, with NULL last."""
    cols = []
    for name in STARTUP_TIE_FIELDS:
        cols.append(F.col(name).isNull().alias(f"_{name}_null"))
        cols.append(F.col(name))
    return cols


def _ordering(*leading: str) -> list[Column]:
    """Struct fields ordering records: leading columns, ts, then nulls-last ties."""
    return [*[F.col(c) for c in leading], F.col("ts"), *tie_order()]


def _pick_first(records: DataFrame, leading: list[str], extra: list[str]) -> DataFrame:
    best = F.min(F.struct(*_ordering(*leading), *[F.col(c) for c in extra])).alias("_k")
    return _unpacked(records.groupBy(*DEVICE_DAY).agg(best), leading, extra)


def _unpacked(kept: DataFrame, leading: list[str], extra: list[str], *also: Column) -> DataFrame:
    """The kept record's columns, from its ordering struct ``_k``."""
    out = [F.col("mid")] + [F.col(f"_k.{n}").alias(n) for n in STARTUP_TIE_FIELDS]
    out += [F.col("_k.ts").alias("ts"), F.col("log_date"), F.col("_k.log_hour").alias("log_hour")]
    out += [F.col(f"_k.{c}").alias(c) for c in leading + [e for e in extra if e != "log_hour"]]
    return kept.select(*out, *also)


def first_per_device_day(records: DataFrame) -> DataFrame:
    """Batch rule: the record with the smallest ts per device-day."""
    return _pick_first(records, [], ["log_hour"]).select(*DEVICE_DAY_COLUMNS)


def with_arrival_window(records: DataFrame) -> DataFrame:
    return records.withColumn("arrival_window", arrival_window(F.col("arrival_ts")))


def first_seen_device_days(records: DataFrame) -> DataFrame:
    """Streaming rule over records carrying ``arrival_ts``.

    Returns the device-day columns plus ``arrival_window`` and ``arrival_ts`` of
    the kept record. Copies of a message arrive in later windows and so never
    beat the original.
    """
    return _pick_first(with_arrival_window(records), *STREAMING_RULE)


def first_seen_and_rejected(classified: DataFrame) -> DataFrame:
    """Kept records and rejected messages of ``classified``, found in one aggregation.

    :func:`first_seen_part` and :func:`rejected_part` take them apart. The messages are
    parsed once for both, and what is worth caching is this result: repeats are gone, and
    its partitions do not depend on how large the landed files are.
    """
    leading, extra = STREAMING_RULE
    valid = F.col("reason").isNull()
    record = F.struct(*_ordering(*leading), *[F.col(c) for c in extra])
    rows = with_arrival_window(classified).select(
        *[F.when(valid, F.col(c)).alias(c) for c in DEVICE_DAY],
        *[F.when(~valid, F.col(c)).alias(c) for c in MESSAGE_KEY],
        F.when(valid, record).alias("_k"),
        F.when(~valid, F.struct("arrival_ts", "value", "reason")).alias("_rejected"),
    )
    kept = rows.groupBy(*DEVICE_DAY, *MESSAGE_KEY).agg(F.min("_k").alias("_k"), F.min("_rejected").alias("_rejected"))
    rejected = F.col("_rejected")
    also = [rejected["arrival_ts"].alias("rejected_ts"), rejected["value"].alias("value"), rejected["reason"].alias("reason")]
    return _unpacked(kept, leading, extra, *[F.col(c) for c in MESSAGE_KEY], *also)


def first_seen_part(both: DataFrame) -> DataFrame:
    """The rows of :func:`first_seen_device_days`."""
    return both.where(F.col("reason").isNull()).drop(*MESSAGE_KEY, "rejected_ts", "value", "reason")


def rejected_part(both: DataFrame) -> DataFrame:
    """The rejected messages, each in its earliest copy."""
    rejected = both.where(F.col("reason").isNotNull())
    return rejected.select(*MESSAGE_KEY, F.col("rejected_ts").alias("arrival_ts"), "value", "reason")


def first_windows(records: DataFrame) -> DataFrame:
    """The seen set: earliest arrival window of each device-day."""
    return (
        with_arrival_window(records)
        .groupBy("log_date", "mid")
        .agg(F.min("arrival_window").alias("first_window"))
    )


def filter_unseen_devices(records: DataFrame) -> DataFrame:
    """Records whose device-day was not seen in an earlier window.

    ``records`` must hold one row per message. All records of a device-day's
    earliest window pass, several per device-day included.
    """
    windowed = with_arrival_window(records)
    seen = first_windows(records)
    return windowed.join(seen, ["log_date", "mid"]).where(F.col("arrival_window") == F.col("first_window"))


def dedup_stage_counts(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Per arrival window: valid messages, those unseen before, kept device-days.

    ``messages`` holds one row per message (valid or not) and ``records`` the
    valid ones, both with ``arrival_ts``.
    """
    windows = with_arrival_window(messages).select("arrival_window").distinct()
    parsed = with_arrival_window(records).groupBy("arrival_window").agg(F.count("*").alias("parsed"))
    unseen = (
        filter_unseen_devices(records)
        .groupBy("arrival_window")
        .agg(F.count("*").alias("unseen"), F.count_distinct("mid", "log_date").alias("kept"))
    )
    return (
        windows.join(parsed, "arrival_window", "left")
        .join(unseen, "arrival_window", "left")
        .select(
            "arrival_window",
            F.coalesce("parsed", F.lit(0)).alias("parsed"),
            F.coalesce("unseen", F.lit(0)).alias("unseen"),
            F.coalesce("kept", F.lit(0)).alias("kept"),
        )
    )


def late_device_days(device_days: DataFrame) -> DataFrame:
    """Device-days per date and how many of them arrived on a later UTC date.

    ``device_days`` carries the kept record's ``arrival_ts``.
    """
    late = utc_date_of(F.col("arrival_ts")) > F.col("log_date")
    return device_days.groupBy("log_date").agg(
        F.count("*").alias("device_days"),
        F.count_if(late).alias("late_device_days"),
    )
