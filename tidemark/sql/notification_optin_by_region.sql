-- Notification opt-in per store region; any flag other than exact Y or N is invalid.
WITH order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code,
           file_path, arrived_at, line_no
    FROM order_feed
), orders_silver AS (
    SELECT order_id, ts AS order_timestamp, customer_id, store_region, notifications
    FROM (SELECT *, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts FROM order_lines)
    WHERE ts > TIMESTAMP '2026-01-01 00:00:00'
)
SELECT store_region, count(*) AS orders, count(*) FILTER (WHERE notifications = 'Y') AS opted_in,
       count(*) FILTER (WHERE notifications = 'N') AS opted_out,
       count(*) FILTER (WHERE NOT coalesce(notifications IN ('Y', 'N'), false)) AS invalid,
       CASE WHEN count(*) FILTER (WHERE notifications IN ('Y', 'N')) > 0
            THEN count(*) FILTER (WHERE notifications = 'Y') / count(*) FILTER (WHERE notifications IN ('Y', 'N')) END AS optin_rate
FROM orders_silver GROUP BY store_region
