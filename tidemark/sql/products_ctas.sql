-- Rows of the initial Parquet product files (ingestion_time is the load instant).
SELECT product_id, product_name, category, price, stock, active, CAST(NULL AS TIMESTAMP) AS ingestion_time
FROM (SELECT DISTINCT product_id, product_name, category, price, stock, active, file_path, line_no FROM product_files)
WHERE regexp_full_match(file_path, 'landing/products/[^/]*\.parquet')
