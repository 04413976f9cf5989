"""Reference SQL (DuckDB dialect) for the active-device reports.

Each constant states, over the landed ``startup_msgs`` table, what the query
of the same name in :mod:`shoppulse.plans.devices` returns. The tests run both
and compare. They are written independently of the Spark code: plain window
functions and JSON path access instead of aggregates over ordering structs.
"""

# Valid start-up messages, one row per (kafka_partition, kafka_offset), with
# the earliest arrival and the reason a message is rejected (NULL when valid).
STARTUP_CTES = """
WITH msg AS (
    SELECT kafka_partition, kafka_offset, min(arrival_ts) AS arrival_ts,
           arg_min(value, arrival_ts) AS value
    FROM startup_msgs GROUP BY kafka_partition, kafka_offset
), obj AS (
    SELECT *, CASE WHEN json_valid(value) THEN
                   CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM msg
), typed AS (
    SELECT kafka_partition, kafka_offset, arrival_ts, value, j,
           coalesce(json_type(j, '$.mid') = 'VARCHAR' AND (j ->> '$.mid') <> '', false) AS mid_ok,
           CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.ts' AS BIGINT)
                WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j ->> '$.ts', '[0-9]+')
                THEN TRY_CAST(j ->> '$.ts' AS BIGINT) END AS ts
    FROM obj
), classified AS (
    SELECT kafka_partition, kafka_offset, arrival_ts, value,
           CASE WHEN j IS NULL THEN 'malformed' WHEN NOT mid_ok THEN 'no_mid'
                WHEN ts IS NULL THEN 'no_ts' END AS reason,
           j ->> '$.mid' AS mid, j ->> '$.uid' AS uid, j ->> '$.appid' AS appid,
           j ->> '$.area' AS area, j ->> '$.os' AS os, j ->> '$.ch' AS ch,
           j ->> '$.type' AS type, j ->> '$.vs' AS vs, ts,
           DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS log_date,
           lpad(CAST(CAST(floor((ts - floor(ts / 86400000) * 86400000) / 3600000) AS BIGINT) AS VARCHAR), 2, '0')
               AS log_hour,
           CAST(floor(epoch_us(arrival_ts) / 3000000) AS BIGINT) AS arrival_window
    FROM typed
), records AS (
    SELECT * FROM classified WHERE reason IS NULL
)
"""

TIES = "uid NULLS LAST, appid NULLS LAST, area NULLS LAST, os NULLS LAST, ch NULLS LAST, type NULLS LAST, vs NULLS LAST"
_DEVICE_DAY_COLS = "mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour"

# Batch rule: smallest ts per device-day, then the tie fields.
BATCH_DEVICE_DAY_CTES = (
    STARTUP_CTES
    + f""", batch_kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, {TIES}) AS rn FROM records
    ) WHERE rn = 1
)
"""
)

# Streaming rule: earliest arrival window, then smallest ts, then the tie fields.
STREAM_DEVICE_DAY_CTES = (
    STARTUP_CTES
    + f""", stream_kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mid, log_date
                                     ORDER BY arrival_window, ts, {TIES}, arrival_ts) AS rn FROM records
    ) WHERE rn = 1
)
"""
)

PARSE_STARTUP_LOGS = (
    STARTUP_CTES
    + "SELECT kafka_partition, kafka_offset, arrival_ts, mid, uid, appid, area, os, ch, type, vs, ts, "
    "log_date, log_hour FROM records"
)

REJECT_STARTUP_LOGS = (
    STARTUP_CTES
    + "SELECT kafka_partition, kafka_offset, arrival_ts, value, reason FROM classified WHERE reason IS NOT NULL"
)

FIRST_PER_DEVICE_DAY = BATCH_DEVICE_DAY_CTES + f"SELECT {_DEVICE_DAY_COLS} FROM batch_kept"

STREAM_DAU_JOB = STREAM_DEVICE_DAY_CTES + f"SELECT {_DEVICE_DAY_COLS} FROM stream_kept"

SCAN_ACTIVE_DEVICES_BY_DATE = (
    STREAM_DEVICE_DAY_CTES + f"SELECT {_DEVICE_DAY_COLS} FROM stream_kept WHERE log_date = DATE '2026-03-15'"
)

DAU_TOTAL = STARTUP_CTES + "SELECT log_date, count(DISTINCT mid) AS dau FROM records GROUP BY log_date"

DAU_HOURLY = STREAM_DEVICE_DAY_CTES + "SELECT log_date, log_hour, count(*) AS ct FROM stream_kept GROUP BY ALL"

DAU_HOURLY_BACKFILL = BATCH_DEVICE_DAY_CTES + "SELECT log_date, log_hour, count(*) AS ct FROM batch_kept GROUP BY ALL"

NEW_DEVICES = (
    STARTUP_CTES
    + """, firsts AS (SELECT mid, min(log_date) AS first_date FROM records GROUP BY mid)
SELECT d.log_date, count(f.mid) AS new_devices
FROM (SELECT DISTINCT log_date FROM records) d LEFT JOIN firsts f ON f.first_date = d.log_date
GROUP BY d.log_date"""
)

STREAM_LATE_DATA = (
    STREAM_DEVICE_DAY_CTES
    + """SELECT log_date, count(*) AS device_days,
       count(*) FILTER (WHERE DATE '1970-01-01' + CAST(floor(epoch_us(arrival_ts) / 86400000000) AS INTEGER)
                              > log_date) AS late_device_days
FROM stream_kept GROUP BY log_date"""
)

SEEN_SET_UPDATE = (
    STARTUP_CTES + "SELECT log_date, mid, min(arrival_window) AS first_window FROM records GROUP BY ALL"
)

FILTER_UNSEEN_DEVICES = (
    STARTUP_CTES
    + """SELECT kafka_partition, kafka_offset, arrival_window, mid, log_date, ts FROM (
    SELECT *, min(arrival_window) OVER (PARTITION BY mid, log_date) AS first_window FROM records
) WHERE arrival_window = first_window"""
)

DEDUP_STAGE_COUNTS = (
    STARTUP_CTES
    + """, unseen AS (
    SELECT * FROM (
        SELECT *, min(arrival_window) OVER (PARTITION BY mid, log_date) AS first_window FROM records
    ) WHERE arrival_window = first_window
)
SELECT w.arrival_window,
       (SELECT count(*) FROM records r WHERE r.arrival_window = w.arrival_window) AS parsed,
       (SELECT count(*) FROM unseen u WHERE u.arrival_window = w.arrival_window) AS unseen,
       (SELECT count(DISTINCT (u.mid, u.log_date)) FROM unseen u WHERE u.arrival_window = w.arrival_window) AS kept
FROM (SELECT DISTINCT arrival_window FROM classified) w"""
)

DAU_BY_CHANNEL = STREAM_DEVICE_DAY_CTES + "SELECT log_date, ch, os, count(*) AS dau FROM stream_kept GROUP BY ALL"

EPOCH_TO_DATE_HOUR = (
    STARTUP_CTES
    + """, local AS (
    SELECT kafka_partition, kafka_offset, ts, timezone('Asia/Shanghai', to_timestamp(ts / 1000.0)) AS t FROM records
)
SELECT kafka_partition, kafka_offset, ts, CAST(t AS DATE) AS log_date, strftime(t, '%H') AS log_hour FROM local"""
)

DAU_BY_VERSION = STREAM_DEVICE_DAY_CTES + "SELECT log_date, vs, count(*) AS dau FROM stream_kept GROUP BY ALL"

RETENTION_NEXT_DAY = (
    STREAM_DEVICE_DAY_CTES
    + """SELECT a.log_date, count(*) AS devices, count(b.mid) AS retained, count(b.mid) / count(*) AS retention
FROM stream_kept a LEFT JOIN stream_kept b ON b.mid = a.mid AND b.log_date = a.log_date + 1
GROUP BY a.log_date"""
)

ACTIVE_DEVICES_ROLLING = (
    STARTUP_CTES
    + """, device_days AS (SELECT DISTINCT mid, log_date FROM records), days AS (SELECT DISTINCT log_date FROM records)
SELECT days.log_date,
       count(DISTINCT mid) FILTER (WHERE d.log_date = days.log_date) AS active_1d,
       count(DISTINCT mid) FILTER (WHERE d.log_date > days.log_date - 7) AS active_7d,
       count(DISTINCT mid) AS active_28d
FROM days JOIN device_days d ON d.log_date BETWEEN days.log_date - 27 AND days.log_date GROUP BY days.log_date"""
)

STARTUP_ACTIVITY_HOURLY = (
    STARTUP_CTES
    + """, hours AS (
    SELECT log_date, log_hour, count(*) AS starts, count(DISTINCT mid) AS active_devices FROM records GROUP BY ALL
)
SELECT hours.*, (SELECT count(DISTINCT mid) FROM records r
                 WHERE r.log_date = hours.log_date AND r.log_hour <= hours.log_hour) AS devices_so_far
FROM hours"""
)
