-- Distinct orders reaching each status per order day and region.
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
)
SELECT CAST(order_timestamp AS DATE) AS order_date, store_region, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'placed') AS placed,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'preparing') AS preparing,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'on the way') AS on_the_way,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS canceled
FROM full_order_info GROUP BY ALL
