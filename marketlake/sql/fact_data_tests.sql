-- uses: order_fact
WITH t AS (
    SELECT 'unique_order_id_order_item_id' AS test_name,
           (SELECT count(*) FROM (SELECT 1 FROM order_fact GROUP BY order_id, order_item_id HAVING count(*) > 1) d) AS failures
    UNION ALL SELECT 'not_null_order_item_id', (SELECT count(*) FROM order_fact WHERE order_item_id IS NULL)
    UNION ALL SELECT 'not_null_order_id', (SELECT count(*) FROM order_fact WHERE order_id IS NULL)
    UNION ALL SELECT 'not_null_product_id', (SELECT count(*) FROM order_fact WHERE product_id IS NULL)
    UNION ALL SELECT 'relationships_order_id', (SELECT count(*) FROM order_fact f WHERE order_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = f.order_id))
    UNION ALL SELECT 'relationships_product_id', (SELECT count(*) FROM order_fact f WHERE product_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id))
)
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
