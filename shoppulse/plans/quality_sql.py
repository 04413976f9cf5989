"""Reference SQL (DuckDB dialect) for :mod:`shoppulse.plans.quality`."""

from shoppulse.plans.devices_sql import STARTUP_CTES
from shoppulse.plans.orders_sql import ORDER_CTE_LIST

REJECT_SUMMARY = (
    STARTUP_CTES
    + ", "
    + ORDER_CTE_LIST
    + """, rejected AS (
    SELECT 'startup' AS topic, arrival_ts, reason FROM classified WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'order', arrival_ts, reason FROM order_classified WHERE reason IS NOT NULL
)
SELECT topic, DATE '1970-01-01' + CAST(floor(epoch_us(arrival_ts) / 86400000000) AS INTEGER) AS arrival_date,
       reason, count(*) AS messages
FROM rejected GROUP BY ALL"""
)
