-- Latest Parquet landing per product.
WITH lines AS (
    SELECT DISTINCT product_id, product_name, category, price, stock, active, discount_pct, file_path, arrived_at, line_no
    FROM product_files WHERE file_path LIKE '%.parquet'
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn
        FROM lines) WHERE rn = 1
)
SELECT product_id, product_name, category, price, stock, active, discount_pct, arrived_at AS updated_at FROM latest
