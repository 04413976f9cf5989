"""Reference SQL (DuckDB dialect) for the order reports in :mod:`shoppulse.plans.orders`."""

# Order messages, one row per (kafka_partition, kafka_offset), typed, with the
# reason a message is rejected (NULL when valid); ``orders`` keeps the latest
# valid message per id.
ORDER_CTE_LIST = """
order_msg AS (
    SELECT kafka_partition, kafka_offset, min(arrival_ts) AS arrival_ts,
           arg_min(value, arrival_ts) AS value
    FROM order_msgs GROUP BY kafka_partition, kafka_offset
), order_obj AS (
    SELECT *, CASE WHEN json_valid(value) THEN
                   CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM order_msg
), order_typed AS (
    SELECT *,
           coalesce(json_type(j, '$.id') = 'VARCHAR' AND (j ->> '$.id') <> '', false) AS id_ok,
           coalesce(json_type(j, '$.create_time') = 'VARCHAR'
                    AND regexp_full_match(j ->> '$.create_time',
                        '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                    AND try_strptime(j ->> '$.create_time', '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS time_ok
    FROM order_obj
), order_classified AS (
    SELECT kafka_partition, kafka_offset, arrival_ts, value,
           CASE WHEN j IS NULL THEN 'malformed' WHEN NOT id_ok THEN 'no_id'
                WHEN NOT time_ok THEN 'bad_create_time' END AS reason,
           j ->> '$.id' AS id, j ->> '$.province_id' AS province_id, j ->> '$.consignee' AS consignee,
           j ->> '$.order_comment' AS order_comment, j ->> '$.consignee_tel' AS consignee_tel,
           j ->> '$.order_status' AS order_status, j ->> '$.payment_way' AS payment_way,
           j ->> '$.user_id' AS user_id, j ->> '$.img_url' AS img_url,
           CASE WHEN json_type(j, '$.total_amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(j ->> '$.total_amount' AS DECIMAL(18, 2)) END AS total_amount,
           j ->> '$.expire_time' AS expire_time, j ->> '$.delivery_address' AS delivery_address,
           j ->> '$.create_time' AS create_time, j ->> '$.operate_time' AS operate_time,
           j ->> '$.tracking_no' AS tracking_no, j ->> '$.parent_order_id' AS parent_order_id,
           j ->> '$.out_trade_no' AS out_trade_no, j ->> '$.trade_body' AS trade_body,
           TRY_CAST(split_part(j ->> '$.create_time', ' ', 1) AS DATE) AS create_date,
           split_part(split_part(j ->> '$.create_time', ':', 1), ' ', 2) AS create_hour
    FROM order_typed
), order_records AS (
    SELECT * FROM order_classified WHERE reason IS NULL
), orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY arrival_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
        FROM order_records
    ) WHERE rn = 1
)
"""

ORDER_CTES = "WITH " + ORDER_CTE_LIST

_ORDER_COLS = (
    "id, province_id, consignee, order_comment, consignee_tel, order_status, payment_way, user_id, img_url, "
    "total_amount, expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id, "
    "out_trade_no, trade_body, create_date, create_hour"
)

PARSE_ORDERS = ORDER_CTES + f"SELECT kafka_partition, kafka_offset, arrival_ts, {_ORDER_COLS} FROM order_records"

REJECT_ORDERS = (
    ORDER_CTES
    + "SELECT kafka_partition, kafka_offset, arrival_ts, value, reason FROM order_classified WHERE reason IS NOT NULL"
)

SPLIT_DATE_HOUR = (
    ORDER_CTES + "SELECT kafka_partition, kafka_offset, id, create_time, create_date, create_hour FROM order_records"
)

STREAM_ORDER_JOB = ORDER_CTES + f"SELECT {_ORDER_COLS} FROM orders"

SINK_ORDERS_UPSERT = (
    ORDER_CTES
    + "SELECT id, user_id, province_id, order_status, total_amount, create_time, create_date, create_hour "
    "FROM orders"
)

SCAN_ORDERS_BY_DATE = (
    ORDER_CTES
    + "SELECT id, province_id, user_id, order_status, total_amount, create_time, create_date, create_hour "
    "FROM orders WHERE create_date = DATE '2026-03-15'"
)

GMV_TOTAL = ORDER_CTES + "SELECT create_date, CAST(sum(total_amount) AS DOUBLE) AS gmv FROM orders GROUP BY ALL"

GMV_HOURLY = (
    ORDER_CTES
    + "SELECT create_date, create_hour, CAST(sum(total_amount) AS DOUBLE) AS sum_amount FROM orders GROUP BY ALL"
)

ORDER_STATUS_DAILY = (
    ORDER_CTES
    + "SELECT create_date, order_status, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS amount "
    "FROM orders GROUP BY ALL"
)

GMV_BY_PROVINCE_DAILY = (
    ORDER_CTES
    + """SELECT o.create_date, o.province_id, trim(p.name) AS name, CAST(sum(o.total_amount) AS DOUBLE) AS gmv
FROM orders o LEFT JOIN base_province p ON CAST(p.id AS VARCHAR) = o.province_id
GROUP BY o.create_date, o.province_id, trim(p.name)"""
)
