"""Reference SQL (DuckDB dialect) for the dashboard reports in :mod:`shoppulse.plans.reports`.

The report date is 2026-03-15, the default of the report functions.
"""

from shoppulse.plans.devices_sql import STREAM_DEVICE_DAY_CTES
from shoppulse.plans.orders_sql import ORDER_CTE_LIST

# Device-days under the streaming rule, orders, and the daily and hourly
# figures both kinds of report are built from.
DASHBOARD_CTES = (
    STREAM_DEVICE_DAY_CTES
    + ", "
    + ORDER_CTE_LIST
    + """, dau_daily AS (
    SELECT log_date, count(*) AS dau FROM stream_kept GROUP BY log_date
), dau_hourly AS (
    SELECT log_date, log_hour, count(*) AS ct FROM stream_kept GROUP BY ALL
), new_daily AS (
    SELECT log_date, count(*) AS new_devices
    FROM (SELECT mid, min(log_date) AS log_date FROM records GROUP BY mid) GROUP BY log_date
), gmv_daily AS (
    SELECT create_date, CAST(sum(total_amount) AS DOUBLE) AS gmv FROM orders GROUP BY ALL
), gmv_hourly AS (
    SELECT create_date, create_hour, CAST(sum(total_amount) AS DOUBLE) AS sum_amount FROM orders GROUP BY ALL
), dau_two_days AS (
    SELECT log_hour AS hour,
           max(ct) FILTER (WHERE log_date = DATE '2026-03-14') AS yesterday,
           max(ct) FILTER (WHERE log_date = DATE '2026-03-15') AS today
    FROM dau_hourly WHERE log_date IN (DATE '2026-03-14', DATE '2026-03-15') GROUP BY log_hour
), gmv_two_days AS (
    SELECT create_hour AS hour,
           max(sum_amount) FILTER (WHERE create_date = DATE '2026-03-14') AS yesterday,
           max(sum_amount) FILTER (WHERE create_date = DATE '2026-03-15') AS today
    FROM gmv_hourly WHERE create_date IN (DATE '2026-03-14', DATE '2026-03-15') GROUP BY create_hour
)
"""
)

REPORT_DATES = (
    STREAM_DEVICE_DAY_CTES
    + "SELECT DISTINCT log_date AS report_date, CAST(log_date - INTERVAL 1 DAY AS DATE) AS previous_date "
    "FROM records"
)

REALTIME_TOTAL = (
    DASHBOARD_CTES
    + """SELECT 1 AS pos, 'dau' AS id, 'Daily active devices' AS name,
       CAST(coalesce((SELECT dau FROM dau_daily WHERE log_date = DATE '2026-03-15'), 0) AS DOUBLE) AS value
UNION ALL
SELECT 2, 'new_mid', 'New devices',
       CAST(coalesce((SELECT new_devices FROM new_daily WHERE log_date = DATE '2026-03-15'), 0) AS DOUBLE)
UNION ALL
SELECT 3, 'order_amount', 'Order amount', (SELECT gmv FROM gmv_daily WHERE create_date = DATE '2026-03-15')"""
)

REALTIME_HOURS_DAU = DASHBOARD_CTES + "SELECT hour, yesterday, today FROM dau_two_days"

REALTIME_HOURS_GMV = DASHBOARD_CTES + "SELECT hour, yesterday, today FROM gmv_two_days"

HOURLY_ZERO_FILL = (
    DASHBOARD_CTES
    + """, grid AS (
    SELECT s.series, d.day, lpad(CAST(h.h AS VARCHAR), 2, '0') AS hour
    FROM (VALUES ('dau'), ('order_amount')) s(series), (VALUES ('today'), ('yesterday')) d(day),
         range(24) h(h)
)
SELECT g.series, g.day, g.hour,
       CAST(coalesce(CASE WHEN g.series = 'dau' AND g.day = 'today' THEN dt.today
                          WHEN g.series = 'dau' THEN dt.yesterday
                          WHEN g.day = 'today' THEN gt.today ELSE gt.yesterday END, 0) AS DOUBLE) AS value
FROM grid g LEFT JOIN dau_two_days dt ON dt.hour = g.hour LEFT JOIN gmv_two_days gt ON gt.hour = g.hour"""
)

HOUR_ROWS_TO_MAP = DASHBOARD_CTES + "SELECT log_date, map_from_entries(list((log_hour, ct))) AS hours FROM dau_hourly GROUP BY log_date"

ORDER_CONVERSION_DAILY = (
    DASHBOARD_CTES
    + """SELECT u.log_date, count(*) AS users, count(b.user_id) AS buyers, count(b.user_id) / count(*) AS conversion
FROM (SELECT DISTINCT log_date, uid FROM records WHERE uid <> '') u
LEFT JOIN (SELECT DISTINCT create_date, user_id FROM orders) b ON b.create_date = u.log_date AND b.user_id = u.uid
GROUP BY u.log_date"""
)
