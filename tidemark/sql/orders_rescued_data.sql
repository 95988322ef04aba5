-- Order lines read with the five original fields; the coupon code is rescued as JSON.
SELECT order_id, order_timestamp, customer_id, store_region, notifications,
       CASE WHEN coupon_code IS NOT NULL THEN json_object('coupon_code', coupon_code)::VARCHAR END AS _rescued_data,
       regexp_extract(file_path, '([^/]*)$', 1) AS source_file
FROM (SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code, file_path, line_no
      FROM order_feed)
