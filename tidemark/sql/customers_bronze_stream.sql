-- Every landed customer change line once, as landed, with its file name.
SELECT customer_id, name, address, city, state, zip_code, email, "timestamp", operation, CAST(NULL AS TIMESTAMP) AS processing_time, regexp_extract(file_path, '([^/]*)$', 1) AS source_file
FROM (SELECT DISTINCT customer_id, name, address, city, state, zip_code, email, "timestamp", operation, file_path, line_no FROM customer_feed)
