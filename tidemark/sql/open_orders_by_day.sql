-- Orders waiting in each open status at the end of each day with events.
WITH events AS (
    SELECT * FROM (
        SELECT DISTINCT order_id, order_status, file_path, arrived_at, line_no,
               CASE WHEN regexp_full_match(status_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(status_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_status_timestamp
        FROM status_feed)
    WHERE order_status_timestamp IS NOT NULL
), days AS (
    SELECT DISTINCT CAST(order_status_timestamp AS DATE) AS status_date FROM events
), ends AS (
    SELECT order_id, order_status, CAST(order_status_timestamp AS DATE) AS entered FROM events
    QUALIFY row_number() OVER (PARTITION BY order_id, CAST(order_status_timestamp AS DATE)
                               ORDER BY order_status_timestamp DESC, arrived_at DESC, file_path DESC, line_no DESC) = 1
), spans AS (
    SELECT *, lead(entered) OVER (PARTITION BY order_id ORDER BY entered) AS until FROM ends
)
SELECT status_date, order_status, count(*) AS open_orders
FROM days JOIN spans ON status_date >= entered AND (until IS NULL OR status_date < until)
WHERE order_status IS NULL OR order_status NOT IN ('delivered', 'canceled')
GROUP BY ALL
