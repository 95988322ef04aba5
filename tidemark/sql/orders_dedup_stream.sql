-- One row per distinct six-column order record: first landing, its file and the number of copies.
WITH lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code,
           file_path, arrived_at, line_no
    FROM order_feed
), ranked AS (
    SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY order_id, order_timestamp, customer_id,
           store_region, notifications, coupon_code) AS copies
    FROM lines
    WINDOW w AS (PARTITION BY order_id, order_timestamp, customer_id, store_region, notifications, coupon_code
                 ORDER BY arrived_at, file_path, line_no)
)
SELECT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code,
       arrived_at AS first_landed_at, file_path AS first_file, copies
FROM ranked WHERE rn = 1
