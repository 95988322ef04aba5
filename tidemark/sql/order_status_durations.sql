-- Consecutive status events per order and the whole seconds between them.
WITH status_lines AS (
    SELECT DISTINCT order_id, order_status, status_timestamp, file_path, arrived_at, line_no FROM status_feed
), status_silver AS (
    SELECT order_id, order_status, CASE WHEN regexp_full_match(status_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(status_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_status_timestamp,
           file_path, arrived_at, line_no
    FROM status_lines
), events AS (
    SELECT * FROM status_silver WHERE order_status_timestamp IS NOT NULL
), durations AS (
    SELECT * FROM (
        SELECT order_id, order_status AS from_status, order_status_timestamp AS from_at,
               lead(order_status) OVER w AS to_status, lead(order_status_timestamp) OVER w AS to_at
        FROM events
        WINDOW w AS (PARTITION BY order_id ORDER BY order_status_timestamp, arrived_at, file_path, line_no)
    ) WHERE to_at IS NOT NULL
)
SELECT *, date_sub('second', from_at, to_at) AS seconds FROM durations
