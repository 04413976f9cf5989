"""Start-up messages -> typed device records, plus a quarantine of bad messages.

A message is valid when its value is a JSON object, ``mid`` is a non-empty JSON
string and ``ts`` is a JSON integer or a string of ASCII digits (epoch
milliseconds) within the years 1 to 9999. Other members are read by exact name and kept as sent; unknown
members, such as a stale ``logDate``, are ignored. ``log_date`` and
``log_hour`` are always derived from ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import json_fields as J
from shoppulse.functions.timeparts import epoch_ms_date_hour
from shoppulse.schemas import STARTUP_TEXT_FIELDS, STARTUP_TIE_FIELDS

# Epoch milliseconds of the years 1 to 9999, the dates that a DATE can hold.
DATED_MS = (-62_135_596_800_000, 253_402_300_799_999)
PARSED_COLUMNS = (
    ["kafka_partition", "kafka_offset", "arrival_ts"] + STARTUP_TEXT_FIELDS + ["ts", "log_date", "log_hour"]
)
REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "value", "reason"]


def classify_startup(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every message with its typed fields and ``reason`` (NULL when valid).

    Reasons, first that applies: 'malformed', 'no_mid', 'no_ts'.
    """
    parsed = J.with_members(messages, "value", STARTUP_TIE_FIELDS, ["mid", "ts"])
    mid_kind = J.kind(F.col("mid"))
    mid_text = J.variant_text(F.col("mid"))
    mid_ok = F.coalesce((mid_kind == F.lit("STRING")) & (mid_text != F.lit("")), F.lit(False))
    ts_kind = J.kind(F.col("ts"))
    ts_text = J.variant_text(F.col("ts"))
    ts_value = F.when(
        ts_kind.isin(J.INTEGER_KINDS) | ((ts_kind == F.lit("STRING")) & ts_text.rlike(r"^[0-9]+\z")),
        ts_text.try_cast("bigint"),
    )
    ts_value = F.when(ts_value.between(*DATED_MS), ts_value)
    typed = parsed.select(
        "kafka_partition",
        "kafka_offset",
        "arrival_ts",
        "value",
        mid_text.alias("mid"),
        *STARTUP_TIE_FIELDS,
        ts_value.alias("ts"),
        F.when(~J.is_object(F.col("value")), F.lit("malformed"))
        .when(~mid_ok, F.lit("no_mid"))
        .when(ts_value.isNull(), F.lit("no_ts"))
        .alias("reason"),
    )
    log_date, log_hour = epoch_ms_date_hour(F.col("ts"), tz)
    return J.computed_once(typed.withColumn("log_date", log_date).withColumn("log_hour", log_hour))


def valid_startup(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_startup(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def text_of_rejected(classified: DataFrame) -> DataFrame:
    """``classified`` with the landed text of rejected messages only.

    The text is most of a message, and nothing reads it once the fields are parsed. A
    cached batch without it takes a fraction of the memory.
    """
    return classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def parse_startup_logs(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed records of the valid messages."""
    return valid_startup(classify_startup(messages, tz))


def reject_startup_logs(messages: DataFrame) -> DataFrame:
    """The messages that are not valid, with the landed text and the reason."""
    return rejected_startup(classify_startup(messages))
