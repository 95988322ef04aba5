-- Landed customer change lines, without the personal data of customers whose winning change is a delete.
WITH lines AS (
    SELECT DISTINCT customer_id, name, address, city, state, zip_code, email, "timestamp", operation,
           file_path, arrived_at, line_no
    FROM customer_feed
), winners AS (
    SELECT customer_id, operation FROM lines
    WHERE operation = 'DELETE'
       OR (operation IS NOT NULL
           AND coalesce(regexp_full_match(email, '([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})'), false))
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY "timestamp" DESC, (operation = 'DELETE') DESC,
                               arrived_at DESC, file_path DESC, line_no DESC) = 1
), marked AS (
    SELECT *, customer_id IN (SELECT customer_id FROM winners WHERE operation = 'DELETE') AS erased FROM lines
)
SELECT file_path, line_no, customer_id,
       CASE WHEN NOT erased THEN name END AS name, CASE WHEN NOT erased THEN address END AS address,
       CASE WHEN NOT erased THEN city END AS city, CASE WHEN NOT erased THEN state END AS state,
       CASE WHEN NOT erased THEN zip_code END AS zip_code, CASE WHEN NOT erased THEN email END AS email,
       "timestamp", operation, erased
FROM marked
