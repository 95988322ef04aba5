-- Monthly coupon use over current orders.
WITH order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code,
           file_path, arrived_at, line_no
    FROM order_feed
), current AS (
    SELECT * FROM (
        SELECT order_id, order_timestamp AS ts_text, customer_id, store_region, notifications, coupon_code, file_path,
               row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn
        FROM order_lines) WHERE rn = 1
), orders_current AS (
    SELECT order_id, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS order_timestamp, customer_id, store_region, notifications,
           coupon_code, file_path
    FROM current
)
SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS month, count(*) AS orders,
       count(coupon_code) AS with_coupon, count(DISTINCT coupon_code) AS distinct_coupons,
       count(coupon_code) / count(*) AS coupon_share
FROM orders_current WHERE order_timestamp IS NOT NULL GROUP BY ALL
