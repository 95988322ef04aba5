-- Each silver order with the customer version valid at its time.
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
), history AS (
    SELECT customer_id, name, address, city, state, zip_code, email, CAST(NULL AS TIMESTAMP) AS processing_time, source_file, timestamp_datetime, timestamp_datetime AS __START_AT, nxt AS __END_AT
FROM linked WHERE operation <> 'DELETE'
), order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, file_path, line_no
    FROM order_feed
), conv AS (
    SELECT *, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM order_lines
), silver AS (
    SELECT order_id, ts AS order_timestamp, customer_id, store_region FROM conv WHERE ts > TIMESTAMP '2026-01-01 00:00:00'
)
SELECT s.order_id, s.order_timestamp, s.customer_id, s.store_region, h.name, h.city, h.state, h.email
FROM silver s LEFT JOIN history h
  ON s.customer_id = h.customer_id AND h.__START_AT <= s.order_timestamp
 AND (h.__END_AT IS NULL OR s.order_timestamp < h.__END_AT)
