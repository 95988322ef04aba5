-- Open orders whose latest status is more than 48 hours older than the end of the feed.
WITH events AS (
    SELECT * FROM (
        SELECT DISTINCT order_id, order_status, file_path, arrived_at, line_no,
               CASE WHEN regexp_full_match(status_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(status_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_status_timestamp
        FROM status_feed)
    WHERE order_status_timestamp IS NOT NULL
), latest AS (
    SELECT order_id, order_status, order_status_timestamp FROM events
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_status_timestamp DESC, arrived_at DESC,
                               file_path DESC, line_no DESC) = 1
), aged AS (
    SELECT *, (epoch_us((SELECT max(arrived_at) FROM status_feed)) - epoch_us(order_status_timestamp)) / 3.6e9 AS open_hours
    FROM latest WHERE order_status IS NULL OR order_status NOT IN ('delivered', 'canceled')
)
SELECT * FROM aged WHERE open_hours > 48
