SELECT 'order_headers' AS table_name, count(*) AS row_count FROM order_headers
UNION ALL
SELECT 'buyers' AS table_name, count(*) AS row_count FROM buyers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS row_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS row_count FROM sellers
UNION ALL
SELECT 'zip_geolocation' AS table_name, count(*) AS row_count FROM zip_geolocation
UNION ALL
SELECT 'marketing_qualified_leads' AS table_name, count(*) AS row_count FROM marketing_qualified_leads
UNION ALL
SELECT 'closed_deals' AS table_name, count(*) AS row_count FROM closed_deals
UNION ALL
SELECT 'category_translation' AS table_name, count(*) AS row_count FROM category_translation
