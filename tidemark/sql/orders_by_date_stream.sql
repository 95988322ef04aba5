-- Daily silver order counts per region (the stream's final state equals the batch count).
WITH order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code,
           file_path, arrived_at, line_no
    FROM order_feed
), orders_silver AS (
    SELECT order_id, ts AS order_timestamp, customer_id, store_region, notifications
    FROM (SELECT *, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts FROM order_lines)
    WHERE ts > TIMESTAMP '2026-01-01 00:00:00'
)
SELECT CAST(order_timestamp AS DATE) AS order_date, store_region, count(*) AS total_daily_orders
FROM orders_silver GROUP BY ALL
