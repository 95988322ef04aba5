-- Latest status event per order.
WITH status_lines AS (
    SELECT DISTINCT order_id, order_status, status_timestamp, file_path, arrived_at, line_no FROM status_feed
), status_silver AS (
    SELECT order_id, order_status, CASE WHEN regexp_full_match(status_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(status_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_status_timestamp,
           file_path, arrived_at, line_no
    FROM status_lines
), events AS (
    SELECT * FROM status_silver WHERE order_status_timestamp IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_status_timestamp DESC, arrived_at DESC,
                                 file_path DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY order_id) AS events
    FROM events
)
SELECT order_id, order_status, order_status_timestamp, events FROM ranked WHERE rn = 1
