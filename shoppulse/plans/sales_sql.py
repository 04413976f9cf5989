"""Reference SQL (DuckDB dialect) for :mod:`shoppulse.plans.sales`.

Search parameters are the defaults of the report functions: date 2026-03-15,
keyword 'Red  WIDGET' (terms 'red' and 'widget'), page offset 20 and size 10.
"""

from shoppulse.plans.orders_sql import ORDER_CTES

# Current users, distinct lines and the sale-detail rows.
SALE_DETAIL_CTES = (
    ORDER_CTES
    + """, users AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST) AS rn FROM user_info
    ) WHERE rn = 1
), lines AS (
    SELECT DISTINCT * FROM order_detail
), detail AS (
    SELECT l.id AS order_detail_id, l.order_id, TRY_CAST(o.user_id AS BIGINT) AS user_id, l.sku_id,
           CASE WHEN upper(trim(u.gender)) IN ('M', 'F') THEN upper(trim(u.gender)) END AS user_gender,
           CAST(year(o.create_date) - year(u.birthday)
                - CASE WHEN month(o.create_date) * 100 + day(o.create_date)
                            < month(u.birthday) * 100 + day(u.birthday) THEN 1 ELSE 0 END AS INTEGER) AS user_age,
           u.user_level, s.price AS sku_price, l.order_price, l.sku_name, s.tm_id AS sku_tm_id, l.sku_num,
           o.province_id, o.create_date AS dt
    FROM lines l
    JOIN orders o ON o.id = CAST(l.order_id AS VARCHAR)
    LEFT JOIN users u ON CAST(u.id AS VARCHAR) = o.user_id
    LEFT JOIN sku_info s ON s.id = l.sku_id
), matches AS (
    SELECT * FROM detail
    WHERE dt = DATE '2026-03-15' AND contains(lower(sku_name), 'red') AND contains(lower(sku_name), 'widget')
), bands AS (
    SELECT 'under_20' AS band, count(*) FILTER (WHERE user_age < 20) AS n FROM matches
    UNION ALL SELECT '20_30', count(*) FILTER (WHERE user_age BETWEEN 20 AND 30) FROM matches
    UNION ALL SELECT 'over_30', count(*) FILTER (WHERE user_age > 30) FROM matches
), genders AS (
    SELECT 'male' AS gender, count(*) FILTER (WHERE user_gender = 'M') AS n FROM matches
    UNION ALL SELECT 'female', count(*) FILTER (WHERE user_gender = 'F') FROM matches
)
"""
)

_DETAIL_COLS = (
    "order_detail_id, order_id, user_id, sku_id, user_gender, user_age, user_level, sku_price, order_price, "
    "sku_name, sku_tm_id, sku_num, province_id, dt"
)

USER_DIM_LATEST = (
    SALE_DETAIL_CTES
    + "SELECT id, login_name, nick_name, name, phone_num, email, user_level, birthday, gender, create_time, "
    "operate_time FROM users"
)

SALE_DETAIL_JOIN = SALE_DETAIL_CTES + f"SELECT {_DETAIL_COLS} FROM detail"

SALE_DETAIL_SEARCH = SALE_DETAIL_CTES + f"SELECT {_DETAIL_COLS} FROM matches"

SALE_DETAIL_TOTAL = SALE_DETAIL_CTES + "SELECT count(*) AS total FROM matches"

SALES_BY_AGE_BAND = SALE_DETAIL_CTES + "SELECT band, n FROM bands"

SALES_BY_GENDER = SALE_DETAIL_CTES + "SELECT gender, n FROM genders"

SHARE_OF_TOTAL = (
    SALE_DETAIL_CTES
    + """, groups AS (
    SELECT 'age' AS facet, band AS grp, n FROM bands UNION ALL SELECT 'gender', gender, n FROM genders
), totals AS (
    SELECT *, sum(n) OVER (PARTITION BY facet) AS total FROM groups
)
SELECT facet, grp, n,
       CASE WHEN total > 0 THEN CAST((n * 20000 + total) // (total * 2) AS DOUBLE) / 100 END AS pct
FROM totals"""
)

SALES_BY_PROVINCE = (
    SALE_DETAIL_CTES
    + """, units AS (SELECT province_id, sum(sku_num) AS units FROM detail GROUP BY province_id)
SELECT p.id AS province_id, trim(p.name) AS name, CAST(coalesce(u.units, 0) AS BIGINT) AS units,
       CAST(least(floor(coalesce(u.units, 0) / 100), 5) AS INTEGER) AS band
FROM base_province p LEFT JOIN units u ON u.province_id = CAST(p.id AS VARCHAR)"""
)

USER_SKU_DAILY = (
    SALE_DETAIL_CTES
    + """SELECT user_id, sku_id, dt, sum(sku_num) AS sku_num, count(DISTINCT order_id) AS order_count,
       CAST(sum(CASE WHEN sku_num IS NOT NULL THEN order_price * sku_num END) AS DOUBLE) AS order_amount
FROM detail GROUP BY user_id, sku_id, dt"""
)

SALE_DETAIL_PAGE = (
    SALE_DETAIL_CTES + f"SELECT {_DETAIL_COLS} FROM matches ORDER BY order_detail_id LIMIT 10 OFFSET 20"
)

PROVINCE_TOP_PRODUCTS = (
    SALE_DETAIL_CTES
    + """, units AS (
    SELECT province_id, sku_id, sum(coalesce(sku_num, 0)) AS units
    FROM detail WHERE province_id IS NOT NULL GROUP BY ALL
)
SELECT province_id, CAST(rank AS INTEGER) AS rank, sku_id, CAST(units AS BIGINT) AS units FROM (
    SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY units DESC, sku_id) AS rank FROM units
) WHERE rank <= 3"""
)

ORDER_LINE_RECONCILIATION = (
    SALE_DETAIL_CTES
    + """, per_order AS (
    SELECT CAST(order_id AS VARCHAR) AS order_id, count(*) AS n_lines,
           CAST(sum(order_price * sku_num) AS DECIMAL(38, 2)) AS line_amount
    FROM lines GROUP BY ALL
)
SELECT coalesce(o.id, l.order_id) AS order_id,
       CASE WHEN o.id IS NULL THEN 'lines_only' WHEN l.order_id IS NULL THEN 'order_only' ELSE 'both' END AS found,
       o.create_date, o.total_amount AS order_amount, coalesce(n_lines, 0) AS n_lines, line_amount,
       o.total_amount - line_amount AS difference
FROM orders o FULL JOIN per_order l ON o.id = l.order_id"""
)

PRODUCTS_BOUGHT_TOGETHER = """
WITH basket AS (SELECT DISTINCT order_id, sku_id FROM order_detail),
product AS (SELECT sku_id, count(*) AS n FROM basket GROUP BY sku_id),
pair AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_both
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL
)
SELECT sku_a, sku_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM basket) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pair JOIN product a ON a.sku_id = sku_a JOIN product b ON b.sku_id = sku_b
"""
