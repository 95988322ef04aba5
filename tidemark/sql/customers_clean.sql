-- Validated customer change lines (processing_time is the load instant, not fixed).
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
)
SELECT customer_id, name, address, city, state, zip_code, email, "timestamp", operation,
       CAST(NULL AS TIMESTAMP) AS processing_time, source_file, timestamp_datetime
FROM clean
