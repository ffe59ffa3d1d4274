WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL AND order_id IS NOT NULL
), n AS (
    SELECT product_id, count(*) AS n_orders FROM baskets GROUP BY product_id
), pairs AS (
    SELECT x.product_id, y.product_id AS other_product_id, count(*) AS n_together
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id
    GROUP BY x.product_id, y.product_id
)
SELECT p.product_id,
       CAST(row_number() OVER (PARTITION BY p.product_id
                               ORDER BY p.n_together DESC, o.n_orders, p.other_product_id) AS INTEGER) AS rank,
       p.other_product_id, p.n_together, p.n_together / s.n_orders AS share
FROM pairs p
JOIN n o ON o.product_id = p.other_product_id
JOIN n s ON s.product_id = p.product_id
QUALIFY rank <= 10
