-- Silver orders: distinct landed lines, ISO text parsed as UTC, kept when strictly after 2026-01-01.
WITH lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, file_path, line_no
    FROM order_feed
), conv AS (
    SELECT *, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM lines
)
SELECT order_id, ts AS order_timestamp, customer_id, store_region, notifications
FROM conv
WHERE ts > TIMESTAMP '2026-01-01 00:00:00'
