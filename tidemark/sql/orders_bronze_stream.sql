-- Every landed order line once, as landed, with its file name.
SELECT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code, CAST(NULL AS TIMESTAMP) AS processing_time, regexp_extract(file_path, '([^/]*)$', 1) AS source_file
FROM (SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code, file_path, line_no FROM order_feed)
