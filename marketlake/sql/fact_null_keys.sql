-- uses: order_fact
SELECT 'order_item_id' AS column_name, order_id, order_item_id, product_id FROM order_fact WHERE order_item_id IS NULL
UNION ALL
SELECT 'order_id', order_id, order_item_id, product_id FROM order_fact WHERE order_id IS NULL
UNION ALL
SELECT 'product_id', order_id, order_item_id, product_id FROM order_fact WHERE product_id IS NULL
