-- Live customers without a silver order in the last 60 days of the feed.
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
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, file_path, arrived_at, line_no FROM order_feed
), orders_silver AS (
    SELECT * FROM (
        SELECT order_id, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_timestamp, customer_id, store_region
        FROM order_lines)
    WHERE order_timestamp > TIMESTAMP '2026-01-01 00:00:00'
), feed AS (
    SELECT max(arrived_at) AS ended FROM order_feed
), per_customer AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, max(order_timestamp) AS last_order_at
    FROM orders_silver GROUP BY customer_id
)
SELECT c.customer_id, c.name, c.email, coalesce(p.orders, 0) AS orders, p.last_order_at,
       date_sub('day', p.last_order_at, f.ended) AS days_since_order
FROM current c CROSS JOIN feed f LEFT JOIN per_customer p ON p.customer_id = c.customer_id
WHERE NOT EXISTS (SELECT 1 FROM orders_silver o WHERE o.customer_id = c.customer_id
                  AND o.order_timestamp >= (SELECT ended - INTERVAL 1440 HOUR FROM feed))
