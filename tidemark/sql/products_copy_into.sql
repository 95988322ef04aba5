-- Every line of every Parquet product file in both folders.
SELECT product_id, product_name, category, price, stock, active, discount_pct
FROM (SELECT DISTINCT product_id, product_name, category, price, stock, active, discount_pct, file_path, line_no
      FROM product_files)
WHERE file_path LIKE '%.parquet'
