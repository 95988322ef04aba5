-- Lines checked and failing per rule and UTC arrival day.
WITH o AS (SELECT DISTINCT * FROM order_feed),
s AS (SELECT DISTINCT * FROM status_feed),
c AS (SELECT DISTINCT * FROM customer_feed),
e AS (SELECT DISTINCT * FROM employee_feed),
flags AS (
    SELECT 'orders_silver' AS table_name, 'valid_notifications' AS rule_name, 'warn' AS action, CAST(arrived_at AS DATE) AS arrival_date, coalesce(notifications IN ('Y', 'N'), false) AS ok FROM o
    UNION ALL SELECT 'orders_silver', 'valid_date', 'drop', CAST(arrived_at AS DATE), coalesce(CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END > TIMESTAMP '2026-01-01 00:00:00', false) FROM o
    UNION ALL SELECT 'orders_silver', 'valid_id', 'fail', CAST(arrived_at AS DATE), customer_id IS NOT NULL FROM o
    UNION ALL SELECT 'status_silver', 'valid_order_status', 'warn', CAST(arrived_at AS DATE), coalesce(order_status IN ('placed', 'preparing', 'on the way', 'delivered', 'canceled'), false) FROM s
    UNION ALL SELECT 'customers_bronze_clean', 'valid_id', 'fail', CAST(arrived_at AS DATE), customer_id IS NOT NULL FROM c
    UNION ALL SELECT 'customers_bronze_clean', 'valid_operation', 'drop', CAST(arrived_at AS DATE), operation IS NOT NULL FROM c
    UNION ALL SELECT 'customers_bronze_clean', 'valid_name', 'warn', CAST(arrived_at AS DATE), coalesce(name IS NOT NULL OR operation = 'DELETE', false) FROM c
    UNION ALL SELECT 'customers_bronze_clean', 'valid_address', 'warn', CAST(arrived_at AS DATE), coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL) OR operation = 'DELETE', false) FROM c
    UNION ALL SELECT 'customers_bronze_clean', 'valid_email', 'drop', CAST(arrived_at AS DATE), coalesce(regexp_full_match(email, '([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})') OR operation = 'DELETE', false) FROM c
    UNION ALL SELECT 'employees_bronze_clean', 'valid_emp_id', 'drop', CAST(arrived_at AS DATE), EmployeeID IS NOT NULL FROM e
)
SELECT table_name, rule_name, action, arrival_date, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS failed_records,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failed_rate
FROM flags GROUP BY ALL
