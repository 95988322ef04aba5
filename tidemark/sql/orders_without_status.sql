-- Silver orders without any status event.
WITH order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code,
           file_path, arrived_at, line_no
    FROM order_feed
), orders_silver AS (
    SELECT order_id, ts AS order_timestamp, customer_id, store_region, notifications
    FROM (SELECT *, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts FROM order_lines)
    WHERE ts > TIMESTAMP '2026-01-01 00:00:00'
), status_lines AS (
    SELECT DISTINCT order_id, order_status, status_timestamp, file_path, arrived_at, line_no FROM status_feed
), status_silver AS (
    SELECT order_id, order_status, CASE WHEN regexp_full_match(status_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(status_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_status_timestamp,
           file_path, arrived_at, line_no
    FROM status_lines
)
SELECT order_id, min(order_timestamp) AS first_order_timestamp, count(*) AS silver_rows
FROM orders_silver WHERE order_id NOT IN (SELECT order_id FROM status_silver)
GROUP BY order_id
