-- Per live customer: distinct orders, delivered orders, first and last order time.
WITH lines AS (
    SELECT DISTINCT customer_id, name, address, city, state, zip_code, email, "timestamp", operation,
           file_path, arrived_at, line_no
    FROM customer_feed
), clean AS (
    SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS source_file,
           make_timestamp("timestamp" * 1000000) AS timestamp_datetime
    FROM lines
    WHERE coalesce(operation IS NOT NULL, false)
      AND coalesce(regexp_full_match(email, '([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})')
                   OR operation = 'DELETE', false)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp_datetime DESC,
           (operation = 'DELETE') DESC, arrived_at DESC, file_path DESC, line_no DESC) AS rn
    FROM clean
), current AS (
    SELECT customer_id, name, email FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
), order_lines AS (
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
), per AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT order_id FROM delivered)) AS delivered,
           min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
    FROM orders_silver GROUP BY customer_id
)
SELECT c.customer_id, c.name, c.email, coalesce(p.orders, 0) AS orders, coalesce(p.delivered, 0) AS delivered,
       p.first_order_at, p.last_order_at
FROM current c LEFT JOIN per p ON c.customer_id = p.customer_id
