-- Delivery times per site and carrier of each order's latest shipment.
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
), delivered AS (
    SELECT *, date_sub('day', order_timestamp, order_status_timestamp) AS days_to_delivery
    FROM full_order_info WHERE order_status = 'delivered'
), h AS (
    SELECT *, (epoch_us(order_status_timestamp) - epoch_us(order_timestamp)) / 3600000000.0 AS hours
    FROM delivered WHERE days_to_delivery IS NOT NULL
), sent AS (
    SELECT DISTINCT order_id, site, carrier FROM shipment_feed
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT site, carrier, count(*) AS deliveries, count(*) FILTER (WHERE days_to_delivery >= 2) AS slow,
       avg(hours) AS avg_hours, max(hours) AS max_hours
FROM h LEFT JOIN sent USING (order_id)
GROUP BY site, carrier
