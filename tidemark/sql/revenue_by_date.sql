-- Revenue beside the daily order counts; an order's items count on the day of its latest silver line.
WITH silver AS (
    SELECT * FROM (
        SELECT order_id, store_region, arrived_at, file_path, line_no,
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
        FROM (SELECT DISTINCT * FROM order_feed))
    WHERE ts > TIMESTAMP '2026-01-01 00:00:00'
), items AS (
    SELECT DISTINCT * FROM order_item_feed
    QUALIFY rank() OVER (PARTITION BY order_id, item_no ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
), home AS (
    SELECT order_id, ts, store_region FROM silver
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
), sold AS (
    SELECT CAST(ts AS DATE) AS order_date, store_region, sum(quantity * unit_price) AS revenue,
           count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS unpriced_items
    FROM home JOIN items USING (order_id) GROUP BY ALL
), daily AS (
    SELECT CAST(ts AS DATE) AS order_date, store_region, count(*) AS total_daily_orders FROM silver GROUP BY ALL
)
SELECT d.order_date, d.store_region, total_daily_orders, coalesce(revenue, 0) AS revenue, coalesce(unpriced_items, 0) AS unpriced_items
FROM daily d LEFT JOIN sold s ON d.order_date = s.order_date AND d.store_region IS NOT DISTINCT FROM s.store_region
