"""Reference SQL (DuckDB dialect) for the jobs in :mod:`shoppulse.plans.jobs`:
what each job's stored table holds after the whole input is processed."""

from shoppulse.plans.change_log_sql import CHANGE_CTES, ORDER_VERSION_CTES
from shoppulse.plans.devices_sql import FIRST_PER_DEVICE_DAY, STARTUP_CTES, STREAM_DAU_JOB, TIES
from shoppulse.plans.reports_sql import DASHBOARD_CTES
from shoppulse.plans.sales_sql import SALE_DETAIL_CTES, SALE_DETAIL_JOIN

SOURCE_MESSAGES = """
SELECT kafka_partition, kafka_offset, min(arrival_ts) AS arrival_ts, arg_min(value, arrival_ts) AS value
FROM startup_msgs GROUP BY kafka_partition, kafka_offset
"""

STREAM_DEDUP_STATE = STREAM_DAU_JOB

DAU_BACKFILL_JOB = FIRST_PER_DEVICE_DAY

STREAM_LIVE_METRICS = (
    DASHBOARD_CTES
    + """SELECT 'dau' AS metric, log_date AS day, CAST(NULL AS VARCHAR) AS hour, CAST(dau AS DOUBLE) AS value
FROM dau_daily
UNION ALL SELECT 'dau', log_date, log_hour, CAST(ct AS DOUBLE) FROM dau_hourly
UNION ALL SELECT 'order_amount', create_date, NULL, gmv FROM gmv_daily
UNION ALL SELECT 'order_amount', create_date, create_hour, sum_amount FROM gmv_hourly"""
)

STREAM_SALE_DETAIL_JOIN = SALE_DETAIL_JOIN

SALE_DETAIL_BUILD_JOB = SALE_DETAIL_JOIN

ORDER_STATE_JOB = (
    ORDER_VERSION_CTES
    + """SELECT * EXCLUDE (seq, pos, newest) FROM (
    SELECT *, count(*) OVER (PARTITION BY id) AS versions,
           row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS newest
    FROM order_versions
) WHERE newest = 1"""
)

DEVICE_REGISTRY_JOB = (
    STARTUP_CTES
    + f""", latest AS (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts DESC, {TIES}) AS newest FROM records
)
SELECT mid, min(log_date) AS first_date, max(log_date) AS last_date, count(DISTINCT log_date) AS active_days,
       count(*) AS starts, {", ".join(f"max({c}) FILTER (WHERE newest = 1) AS {c}" for c in ("uid", "area", "os", "ch", "vs"))}
FROM latest GROUP BY mid"""
)

DAILY_REPORT_JOB = (
    DASHBOARD_CTES
    + """, figures AS (
    SELECT coalesce(d.log_date, g.create_date) AS report_date, coalesce(dau, 0) AS dau,
           coalesce(new_devices, 0) AS new_mid, gmv AS order_amount
    FROM dau_daily d LEFT JOIN new_daily n ON n.log_date = d.log_date FULL JOIN gmv_daily g ON g.create_date = d.log_date
)
SELECT a.*, 100 * (a.dau - b.dau) / nullif(CAST(b.dau AS DOUBLE), 0) AS dau_change,
       100 * (a.new_mid - b.new_mid) / nullif(CAST(b.new_mid AS DOUBLE), 0) AS new_mid_change,
       100 * (a.order_amount - b.order_amount) / nullif(b.order_amount, 0) AS order_amount_change
FROM figures a LEFT JOIN figures b ON b.report_date = a.report_date - 1"""
)

SALE_REPORT_JOB = (
    SALE_DETAIL_CTES
    + """, grouped AS (
    SELECT 'age' AS facet, CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age <= 30 THEN '20_30'
                                WHEN user_age > 30 THEN 'over_30' END AS grp, * FROM detail
    UNION ALL SELECT 'gender', CASE user_gender WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END, * FROM detail
), groups AS (
    SELECT * FROM (SELECT DISTINCT dt FROM detail),
        (VALUES ('age', 'under_20'), ('age', '20_30'), ('age', 'over_30'), ('gender', 'male'), ('gender', 'female')) v(facet, grp)
), counted AS (
    SELECT g.dt, g.facet, g.grp, count(d.dt) AS n, CAST(sum(d.order_price * d.sku_num) AS DOUBLE) AS amount
    FROM groups g LEFT JOIN grouped d USING (dt, facet, grp) GROUP BY ALL
)
SELECT dt, facet, grp, n, round(100 * n / nullif(sum(n) OVER (PARTITION BY dt, facet), 0) + 1e-9, 2) AS pct, amount
FROM counted"""
)

CDC_TOPICS_JOB = (
    CHANGE_CTES
    + """, shop_rows AS (
    SELECT seq, CAST(pos - 1 AS INTEGER) AS row_pos, rows[pos].after AS after,
           CASE WHEN tbl = 'order_info' AND event_type = 'INSERT' THEN 'order'
                WHEN tbl = 'order_detail' AND event_type = 'INSERT' THEN 'order_detail'
                WHEN tbl = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user' END AS topic
    FROM row_data, range(1, len(rows) + 1) AS t(pos)
)
SELECT seq, row_pos, topic, map_from_entries(list_transform(after, lambda pair: {'k': pair.name, 'v': pair.value})) AS members
FROM shop_rows WHERE topic IS NOT NULL"""
)
