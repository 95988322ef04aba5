-- Files and rows inserted by the three loads; the repeated load inserts nothing.
WITH lines AS (SELECT DISTINCT file_path, line_no FROM product_files WHERE file_path LIKE '%.parquet'),
l1 AS (SELECT count(DISTINCT file_path) AS f, count(*) AS r FROM lines WHERE file_path LIKE 'landing/products/%'),
l2 AS (SELECT count(DISTINCT file_path) AS f, count(*) AS r FROM lines WHERE file_path LIKE 'landing/products_incremental/%')
SELECT 1 AS load_no, f AS files_loaded, r AS num_affected_rows, r AS num_inserted_rows FROM l1
UNION ALL SELECT 2, f, r, r FROM l2
UNION ALL SELECT 3, 0, 0, 0
