-- Customer change lines breaking any of the five rules, with the rules broken and the action.
WITH lines AS (
    SELECT DISTINCT customer_id, name, address, city, state, zip_code, email, "timestamp", operation,
           file_path, arrived_at, line_no
    FROM customer_feed
), flags AS (
    SELECT file_path, line_no, customer_id, operation,
           coalesce(customer_id IS NOT NULL, false) AS ok_id,
           coalesce(operation IS NOT NULL, false) AS ok_op,
           coalesce(name IS NOT NULL OR operation = 'DELETE', false) AS ok_name,
           coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL)
                    OR operation = 'DELETE', false) AS ok_address,
           coalesce(regexp_full_match(email, '([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})')
                    OR operation = 'DELETE', false) AS ok_email
    FROM lines
)
SELECT file_path, line_no, customer_id, operation,
       list_filter([CASE WHEN NOT ok_id THEN 'valid_id' END, CASE WHEN NOT ok_op THEN 'valid_operation' END,
                    CASE WHEN NOT ok_name THEN 'valid_name' END, CASE WHEN NOT ok_address THEN 'valid_address' END,
                    CASE WHEN NOT ok_email THEN 'valid_email' END], lambda x: x IS NOT NULL) AS failed_rules,
       CASE WHEN NOT ok_id THEN 'fail' WHEN NOT ok_op OR NOT ok_email THEN 'drop' ELSE 'warn' END AS action
FROM flags
WHERE NOT (ok_id AND ok_op AND ok_name AND ok_address AND ok_email)
