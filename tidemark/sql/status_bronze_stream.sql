-- Every landed status line once, as landed, with its file name.
SELECT order_id, order_status, status_timestamp, CAST(NULL AS TIMESTAMP) AS processing_time, regexp_extract(file_path, '([^/]*)$', 1) AS source_file
FROM (SELECT DISTINCT order_id, order_status, status_timestamp, file_path, line_no FROM status_feed)
