-- Pairs of products in at least three common orders, with a lift above 1.
WITH items AS (
    SELECT DISTINCT * FROM order_item_feed
    QUALIFY rank() OVER (PARTITION BY order_id, item_no ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
), baskets AS (
    SELECT DISTINCT order_id, product_id FROM items WHERE product_id IS NOT NULL AND quantity > 0
), counts AS (
    SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
WHERE orders_together * (SELECT count(DISTINCT order_id) FROM baskets) > a.n * b.n
