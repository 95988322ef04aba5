-- Top ten customers by distinct orders per store region, ties to the lower id.
WITH order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code,
           file_path, arrived_at, line_no
    FROM order_feed
), orders_silver AS (
    SELECT order_id, ts AS order_timestamp, customer_id, store_region, notifications
    FROM (SELECT *, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts FROM order_lines)
    WHERE ts > TIMESTAMP '2026-01-01 00:00:00'
), c AS (
    SELECT store_region, customer_id, count(DISTINCT order_id) AS orders
    FROM orders_silver WHERE store_region IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY store_region ORDER BY orders DESC, customer_id ASC NULLS LAST) AS rank
    FROM c
)
SELECT store_region, CAST(rank AS INTEGER) AS rank, customer_id, orders FROM r WHERE rank <= 10
