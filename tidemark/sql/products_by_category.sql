-- Category summary of current products.
WITH lines AS (
    SELECT DISTINCT product_id, product_name, category, price, stock, active, discount_pct, file_path, arrived_at, line_no
    FROM product_files WHERE file_path LIKE '%.parquet'
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn
        FROM lines) WHERE rn = 1
)
SELECT category, count(*) AS products, count(*) FILTER (WHERE active) AS active_products, sum(stock) AS total_stock,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM latest GROUP BY category
