"""Reference SQL (DuckDB dialect) for :mod:`shoppulse.plans.change_log`."""

from shoppulse.schemas import ORDER_TAIL_FIELDS, ORDER_TEXT_FIELDS

# Entries of database 'shopdb', one per seq, with the number of rows carried.
CHANGE_CTES = """
WITH entries AS (
    SELECT seq, any_value(db) AS db, any_value(tbl) AS tbl, any_value(entry_type) AS entry_type,
           any_value(event_type) AS event_type, any_value(execute_ts) AS execute_ts,
           any_value(rows) AS rows
    FROM change_entries WHERE db = 'shopdb' GROUP BY seq
), row_data AS (
    SELECT *, len(rows) AS n_rows FROM entries WHERE entry_type = 'ROWDATA'
), routed AS (
    SELECT *, 'order' AS topic FROM row_data WHERE tbl = 'order_info' AND event_type = 'INSERT'
)
"""

SOURCE_CHANGE_LOG = (
    CHANGE_CTES
    + "SELECT seq, db, tbl, entry_type, event_type, execute_ts, CAST(len(rows) AS INTEGER) AS n_rows FROM entries"
)

CDC_FILTER_ROW_DATA = CHANGE_CTES + "SELECT seq, tbl, event_type, CAST(n_rows AS INTEGER) AS n_rows FROM row_data"

CDC_ROUTE_INSERTS = (
    CHANGE_CTES + "SELECT seq, tbl, event_type, topic, CAST(n_rows AS INTEGER) AS n_rows FROM routed"
)

CDC_AFTER_IMAGES = (
    CHANGE_CTES
    + """SELECT seq, CAST(pos - 1 AS INTEGER) AS row_pos, rows[pos].after AS after
FROM routed, range(1, len(rows) + 1) AS t(pos)"""
)

CDC_ORDER_UPDATES = (
    CHANGE_CTES
    + """SELECT DATE '1970-01-01' + CAST(floor(epoch_us(execute_ts) / 86400000000) AS INTEGER) AS change_date,
       event_type, count(*) AS entries, CAST(sum(n_rows) AS BIGINT) AS changed_rows
FROM row_data WHERE tbl = 'order_info' AND event_type IN ('UPDATE', 'DELETE') GROUP BY ALL"""
)


def _value(name: str) -> str:
    """The last value under ``name`` in the after-image of row ``pos``."""
    return f"list_filter(rows[pos].after, lambda pair: pair.name = '{name}')[-1].value"


ORDER_VERSION_CTES = CHANGE_CTES + f""", order_versions AS (
    SELECT seq, pos, execute_ts AS changed_at, {", ".join(f"{_value(name)} AS {name}" for name in ORDER_TEXT_FIELDS + ORDER_TAIL_FIELDS)},
           TRY_CAST({_value("total_amount")} AS DECIMAL(18, 2)) AS total_amount
    FROM row_data, range(1, len(rows) + 1) AS t(pos)
    WHERE tbl = 'order_info' AND event_type IN ('INSERT', 'UPDATE') AND {_value("id")} <> ''
)
"""

ORDER_STATUS_FLOW = (
    ORDER_VERSION_CTES
    + """, before AS (
    SELECT *, lag(order_status) OVER w AS old_status, row_number() OVER w AS n FROM order_versions
    WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
), held AS (
    SELECT *, lag(changed_at) OVER (PARTITION BY id ORDER BY seq, pos) AS since
    FROM before WHERE n = 1 OR order_status IS DISTINCT FROM old_status
)
SELECT old_status AS from_status, order_status AS to_status, count(*) AS moves,
       avg(epoch_us(changed_at) - epoch_us(since)) / 1e6 AS avg_seconds,
       max(epoch_us(changed_at) - epoch_us(since)) / 1e6 AS max_seconds
FROM held WHERE n > 1 GROUP BY ALL"""
)
