-- Silver orders per week and region, with the change from the calendar week before.
WITH order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, file_path, arrived_at, line_no FROM order_feed
), orders_silver AS (
    SELECT * FROM (
        SELECT order_id, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_timestamp, customer_id, store_region
        FROM order_lines)
    WHERE order_timestamp > TIMESTAMP '2026-01-01 00:00:00'
), weekly AS (
    SELECT CAST(date_trunc('week', order_timestamp) AS DATE) AS week_start, store_region, count(*) AS orders
    FROM orders_silver GROUP BY ALL
)
SELECT w.week_start, w.store_region, w.orders, coalesce(p.orders, 0) AS previous_orders,
       w.orders - coalesce(p.orders, 0) AS change, (w.orders - p.orders) / p.orders AS change_rate
FROM weekly w
LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.store_region IS NOT DISTINCT FROM w.store_region
