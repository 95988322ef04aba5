-- Order lines breaking any order rule, with the rules broken and the action.
WITH order_lines AS (
    SELECT DISTINCT order_id, order_timestamp, customer_id, store_region, notifications, coupon_code,
           file_path, arrived_at, line_no
    FROM order_feed
), flags AS (
    SELECT file_path, line_no, order_id,
           coalesce(notifications IN ('Y', 'N'), false) AS ok_n,
           coalesce(CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END > TIMESTAMP '2026-01-01 00:00:00', false) AS ok_d,
           customer_id IS NOT NULL AS ok_i
    FROM order_lines
)
SELECT file_path, line_no, order_id,
       list_filter([CASE WHEN NOT ok_n THEN 'valid_notifications' END, CASE WHEN NOT ok_d THEN 'valid_date' END,
                    CASE WHEN NOT ok_i THEN 'valid_id' END], lambda x: x IS NOT NULL) AS failed_rules,
       CASE WHEN NOT ok_i THEN 'fail' WHEN NOT ok_d THEN 'drop' ELSE 'warn' END AS action
FROM flags WHERE NOT (ok_n AND ok_d AND ok_i)
