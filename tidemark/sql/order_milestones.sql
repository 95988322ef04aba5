-- One row per current order with the first time it reached each status.
WITH current AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_timestamp, customer_id, store_region
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
), events AS (
    SELECT * FROM (
        SELECT DISTINCT order_id, order_status, file_path, arrived_at, line_no,
               CASE WHEN regexp_full_match(status_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(status_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_status_timestamp
        FROM status_feed)
    WHERE order_status_timestamp IS NOT NULL
), reached AS (
    SELECT order_id, min(order_status_timestamp) FILTER (WHERE order_status = 'placed') AS placed_at,
           min(order_status_timestamp) FILTER (WHERE order_status = 'preparing') AS preparing_at,
           min(order_status_timestamp) FILTER (WHERE order_status = 'on the way') AS on_the_way_at,
           min(order_status_timestamp) FILTER (WHERE order_status = 'delivered') AS delivered_at,
           min(order_status_timestamp) FILTER (WHERE order_status = 'canceled') AS canceled_at
    FROM events GROUP BY order_id
)
SELECT c.*, r.* EXCLUDE (order_id),
       (epoch_us(least(delivered_at, canceled_at)) - epoch_us(order_timestamp)) / 3.6e9 AS hours_to_close
FROM current c LEFT JOIN reached r ON r.order_id = c.order_id
