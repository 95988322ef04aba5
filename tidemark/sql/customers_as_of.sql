-- Customer state at 2026-07-01 00:00:00 UTC: SCD type 1 over the changes sequenced at or before it.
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
    FROM clean WHERE timestamp_datetime <= TIMESTAMP '2026-07-01 00:00:00'
)
SELECT customer_id, name, address, city, state, zip_code, email, CAST(NULL AS TIMESTAMP) AS processing_time, source_file, timestamp_datetime
FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
