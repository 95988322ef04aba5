-- Products whose stock lasts less than 14 days at the rate of sale of the last 28.
WITH silver AS (
    SELECT * FROM (
        SELECT order_id, store_region, arrived_at, file_path, line_no,
               CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
        FROM (SELECT DISTINCT * FROM order_feed))
    WHERE ts > TIMESTAMP '2026-01-01 00:00:00'
), items AS (
    SELECT DISTINCT * FROM order_item_feed
    QUALIFY rank() OVER (PARTITION BY order_id, item_no ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
), product_latest AS (
    WITH lines AS (
        SELECT DISTINCT product_id, product_name, category, price, stock, active, discount_pct, file_path, arrived_at, line_no
        FROM product_files WHERE file_path LIKE '%.parquet'
    ), latest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn
            FROM lines) WHERE rn = 1
    )
    SELECT product_id, product_name, category, price, stock, active, discount_pct, arrived_at AS updated_at FROM latest
), recent AS (
    SELECT DISTINCT order_id FROM silver WHERE ts >= (SELECT max(ts) FROM silver) - INTERVAL 672 HOURS
), sold AS (
    SELECT product_id, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS sold
    FROM items WHERE order_id IN (SELECT order_id FROM recent) GROUP BY product_id
)
SELECT product_id, product_name, stock, sold, greatest(coalesce(stock, 0), 0) * 28 / sold AS days_left
FROM product_latest JOIN sold USING (product_id)
WHERE sold > 0 AND active IS DISTINCT FROM false AND greatest(coalesce(stock, 0), 0) * 28 / sold < 14
