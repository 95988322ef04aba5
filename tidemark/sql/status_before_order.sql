-- Status lines that landed before any line of their order.
WITH status_lines AS (
    SELECT DISTINCT order_id, order_status, status_timestamp, file_path, arrived_at, line_no FROM status_feed
), status_silver AS (
    SELECT order_id, order_status, CASE WHEN regexp_full_match(status_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(status_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_status_timestamp,
           file_path, arrived_at, line_no
    FROM status_lines
), landed AS (SELECT order_id, min(arrived_at) AS order_landed_at FROM order_feed GROUP BY order_id)
SELECT s.order_id, s.file_path, s.line_no, s.arrived_at AS status_landed_at, l.order_landed_at,
       date_sub('second', s.arrived_at, l.order_landed_at) AS wait_seconds
FROM status_lines s JOIN landed l ON s.order_id = l.order_id
WHERE s.arrived_at < l.order_landed_at
