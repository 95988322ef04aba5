-- SCD type 2 over cleaned customer changes: ties collapse, each upsert open until the next event.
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
), collapsed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, timestamp_datetime ORDER BY
               (operation = 'DELETE') DESC, arrived_at DESC, file_path DESC, line_no DESC) AS rn
        FROM clean) WHERE rn = 1
), linked AS (
    SELECT *, lead(timestamp_datetime) OVER (PARTITION BY customer_id ORDER BY timestamp_datetime) AS nxt
    FROM collapsed
)
SELECT customer_id, name, address, city, state, zip_code, email, CAST(NULL AS TIMESTAMP) AS processing_time, source_file, timestamp_datetime, timestamp_datetime AS __START_AT, nxt AS __END_AT
FROM linked WHERE operation <> 'DELETE'
