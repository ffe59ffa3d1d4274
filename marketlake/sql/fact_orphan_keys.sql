-- uses: order_fact
SELECT 'order_id' AS relationship, order_id AS key_value, count(*) AS n_rows
FROM order_fact f
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = f.order_id)
GROUP BY order_id
UNION ALL
SELECT 'product_id', product_id, count(*)
FROM order_fact f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
GROUP BY product_id
