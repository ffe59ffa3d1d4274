WITH t AS (
    SELECT 'unique:order_headers.order_id' AS check_name, (SELECT count(*) FROM (SELECT 1 FROM order_headers GROUP BY order_id HAVING count(*) > 1) d) AS failures
    UNION ALL SELECT 'not_null:order_headers.order_id', (SELECT count(*) FROM order_headers WHERE order_id IS NULL)
    UNION ALL SELECT 'unique:buyers.customer_id' AS check_name, (SELECT count(*) FROM (SELECT 1 FROM buyers GROUP BY customer_id HAVING count(*) > 1) d) AS failures
    UNION ALL SELECT 'not_null:buyers.customer_id', (SELECT count(*) FROM buyers WHERE customer_id IS NULL)
    UNION ALL SELECT 'unique:products.product_id' AS check_name, (SELECT count(*) FROM (SELECT 1 FROM products GROUP BY product_id HAVING count(*) > 1) d) AS failures
    UNION ALL SELECT 'not_null:products.product_id', (SELECT count(*) FROM products WHERE product_id IS NULL)
    UNION ALL SELECT 'unique:sellers.seller_id' AS check_name, (SELECT count(*) FROM (SELECT 1 FROM sellers GROUP BY seller_id HAVING count(*) > 1) d) AS failures
    UNION ALL SELECT 'not_null:sellers.seller_id', (SELECT count(*) FROM sellers WHERE seller_id IS NULL)
    UNION ALL SELECT 'unique:marketing_qualified_leads.mql_id' AS check_name, (SELECT count(*) FROM (SELECT 1 FROM marketing_qualified_leads GROUP BY mql_id HAVING count(*) > 1) d) AS failures
    UNION ALL SELECT 'not_null:marketing_qualified_leads.mql_id', (SELECT count(*) FROM marketing_qualified_leads WHERE mql_id IS NULL)
    UNION ALL SELECT 'unique:order_items.order_id,order_item_id', (SELECT count(*) FROM (SELECT 1 FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1) d)
    UNION ALL SELECT 'relationship:order_items.order_id', (SELECT count(*) FROM order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers y WHERE y.order_id = x.order_id))
    UNION ALL SELECT 'relationship:order_items.product_id', (SELECT count(*) FROM order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id))
    UNION ALL SELECT 'relationship:order_items.seller_id', (SELECT count(*) FROM order_items x WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers y WHERE y.seller_id = x.seller_id))
    UNION ALL SELECT 'relationship:order_payments.order_id', (SELECT count(*) FROM order_payments x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers y WHERE y.order_id = x.order_id))
    UNION ALL SELECT 'relationship:order_reviews.order_id', (SELECT count(*) FROM order_reviews x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers y WHERE y.order_id = x.order_id))
    UNION ALL SELECT 'relationship:order_headers.customer_id', (SELECT count(*) FROM order_headers x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers y WHERE y.customer_id = x.customer_id))
    UNION ALL SELECT 'relationship:closed_deals.mql_id', (SELECT count(*) FROM closed_deals x WHERE x.mql_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM marketing_qualified_leads y WHERE y.mql_id = x.mql_id))
    UNION ALL SELECT 'relationship:closed_deals.seller_id', (SELECT count(*) FROM closed_deals x WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers y WHERE y.seller_id = x.seller_id))
)
SELECT check_name, failures, failures = 0 AS success FROM t
