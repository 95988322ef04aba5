-- The catalog at version 3: batches 1 to 3 merged in order.
WITH v0 AS (SELECT product_id, product_name, price, status FROM product_catalog),
b1 AS (SELECT product_id, product_name, price, status FROM catalog_updates WHERE batch_no = 1), m1 AS (
    SELECT p.product_id AS t_id, p.product_name AS t_name, p.price AS t_price, p.status AS t_status,
           s.product_id AS s_id, s.product_name AS s_name, s.price AS s_price, s.status AS s_status,
           CASE WHEN p.product_id IS NOT NULL AND s.product_id IS NOT NULL AND s.status = 'update' THEN 'update'
                WHEN p.product_id IS NOT NULL AND s.product_id IS NOT NULL AND s.status = 'delete' THEN 'delete'
                WHEN p.product_id IS NULL AND s.status = 'new' THEN 'insert' END AS action
    FROM v0 p FULL OUTER JOIN b1 s ON p.product_id = s.product_id
), v1 AS (
    SELECT t_id AS product_id, t_name AS product_name,
           CASE WHEN action = 'update' THEN s_price ELSE t_price END AS price,
           CASE WHEN action = 'update' THEN 'update' ELSE t_status END AS status
    FROM m1 WHERE t_id IS NOT NULL AND action IS DISTINCT FROM 'delete'
    UNION ALL
    SELECT s_id, s_name, s_price, 'new' FROM m1 WHERE action = 'insert'
),
b2 AS (SELECT product_id, product_name, price, status FROM catalog_updates WHERE batch_no = 2), m2 AS (
    SELECT p.product_id AS t_id, p.product_name AS t_name, p.price AS t_price, p.status AS t_status,
           s.product_id AS s_id, s.product_name AS s_name, s.price AS s_price, s.status AS s_status,
           CASE WHEN p.product_id IS NOT NULL AND s.product_id IS NOT NULL AND s.status = 'update' THEN 'update'
                WHEN p.product_id IS NOT NULL AND s.product_id IS NOT NULL AND s.status = 'delete' THEN 'delete'
                WHEN p.product_id IS NULL AND s.status = 'new' THEN 'insert' END AS action
    FROM v1 p FULL OUTER JOIN b2 s ON p.product_id = s.product_id
), v2 AS (
    SELECT t_id AS product_id, t_name AS product_name,
           CASE WHEN action = 'update' THEN s_price ELSE t_price END AS price,
           CASE WHEN action = 'update' THEN 'update' ELSE t_status END AS status
    FROM m2 WHERE t_id IS NOT NULL AND action IS DISTINCT FROM 'delete'
    UNION ALL
    SELECT s_id, s_name, s_price, 'new' FROM m2 WHERE action = 'insert'
),
b3 AS (SELECT product_id, product_name, price, status FROM catalog_updates WHERE batch_no = 3), m3 AS (
    SELECT p.product_id AS t_id, p.product_name AS t_name, p.price AS t_price, p.status AS t_status,
           s.product_id AS s_id, s.product_name AS s_name, s.price AS s_price, s.status AS s_status,
           CASE WHEN p.product_id IS NOT NULL AND s.product_id IS NOT NULL AND s.status = 'update' THEN 'update'
                WHEN p.product_id IS NOT NULL AND s.product_id IS NOT NULL AND s.status = 'delete' THEN 'delete'
                WHEN p.product_id IS NULL AND s.status = 'new' THEN 'insert' END AS action
    FROM v2 p FULL OUTER JOIN b3 s ON p.product_id = s.product_id
), v3 AS (
    SELECT t_id AS product_id, t_name AS product_name,
           CASE WHEN action = 'update' THEN s_price ELSE t_price END AS price,
           CASE WHEN action = 'update' THEN 'update' ELSE t_status END AS status
    FROM m3 WHERE t_id IS NOT NULL AND action IS DISTINCT FROM 'delete'
    UNION ALL
    SELECT s_id, s_name, s_price, 'new' FROM m3 WHERE action = 'insert'
)
SELECT * FROM v3
