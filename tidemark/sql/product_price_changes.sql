-- Price changes between consecutive priced Parquet landings of each product.
WITH lines AS (
    SELECT DISTINCT product_id, price, file_path, arrived_at, line_no
    FROM product_files WHERE file_path LIKE '%.parquet' AND price IS NOT NULL
), p AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY arrived_at, file_path, line_no) AS old_price FROM lines
)
SELECT product_id, arrived_at AS changed_at, old_price, price AS new_price FROM p WHERE old_price <> price
