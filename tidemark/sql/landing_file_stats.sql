-- Files, distinct lines and re-delivered rows per feed and arrival day.
WITH rows AS (
    SELECT 'order_feed' AS feed, CAST(arrived_at AS DATE) AS arrival_date, file_path, line_no FROM order_feed
    UNION ALL SELECT 'status_feed' AS feed, CAST(arrived_at AS DATE) AS arrival_date, file_path, line_no FROM status_feed
    UNION ALL SELECT 'customer_feed' AS feed, CAST(arrived_at AS DATE) AS arrival_date, file_path, line_no FROM customer_feed
    UNION ALL SELECT 'employee_feed' AS feed, CAST(arrived_at AS DATE) AS arrival_date, file_path, line_no FROM employee_feed
    UNION ALL SELECT 'product_files' AS feed, CAST(arrived_at AS DATE) AS arrival_date, file_path, line_no FROM product_files
)
SELECT feed, arrival_date, count(DISTINCT file_path) AS files, count(DISTINCT (file_path, line_no)) AS lines,
       count(*) AS delivered_rows, count(*) - count(DISTINCT (file_path, line_no)) AS redelivered_rows
FROM rows GROUP BY ALL
