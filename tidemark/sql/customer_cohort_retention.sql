-- Share of each first-order month's customers who ordered in each later month.
WITH order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, file_path, arrived_at, line_no FROM order_feed
), orders_silver AS (
    SELECT * FROM (
        SELECT order_id, CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
                   THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_timestamp, customer_id, store_region
        FROM order_lines)
    WHERE order_timestamp > TIMESTAMP '2026-01-01 00:00:00'
), cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_timestamp)) AS DATE) AS cohort_month FROM orders_silver GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1
)
SELECT c.cohort_month, CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month,
       date_diff('month', c.cohort_month, CAST(date_trunc('month', o.order_timestamp) AS DATE)) AS months_since,
       count(DISTINCT o.customer_id) AS active_customers, any_value(s.cohort_customers) AS cohort_customers,
       count(DISTINCT o.customer_id) / any_value(s.cohort_customers) AS retention_rate
FROM orders_silver o JOIN cohorts c ON c.customer_id IS NOT DISTINCT FROM o.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
