-- Monthly cancellation rate per store region.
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
), full_order_info AS (
    SELECT s.order_id, o.order_timestamp, o.store_region, s.order_status, s.order_status_timestamp
    FROM status_silver s JOIN orders_silver o ON s.order_id = o.order_id
), cancelled AS (
    SELECT *, date_sub('day', order_timestamp, order_status_timestamp) AS days_to_cancel
    FROM full_order_info WHERE order_status = 'canceled'
), m AS (
    SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS month, store_region, count(DISTINCT order_id) AS orders
    FROM orders_silver GROUP BY ALL
), c AS (
    SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS month, store_region, count(DISTINCT order_id) AS cancelled
    FROM cancelled GROUP BY ALL
)
SELECT m.month, m.store_region, m.orders, coalesce(c.cancelled, 0) AS cancelled,
       coalesce(c.cancelled, 0) / m.orders AS cancel_rate
FROM m LEFT JOIN c ON m.month = c.month AND m.store_region IS NOT DISTINCT FROM c.store_region
