SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers) d) AS distinct_rows,
       (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers) d) AS repeated_rows
UNION ALL
SELECT 'buyers' AS table_name, (SELECT count(*) FROM buyers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers) d) AS distinct_rows,
       (SELECT count(*) FROM buyers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers) d) AS repeated_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items) d) AS distinct_rows,
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items) d) AS repeated_rows
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments) d) AS distinct_rows,
       (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments) d) AS repeated_rows
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews) d) AS distinct_rows,
       (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews) d) AS repeated_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM products) d) AS distinct_rows,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products) d) AS repeated_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers) d) AS distinct_rows,
       (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers) d) AS repeated_rows
UNION ALL
SELECT 'zip_geolocation' AS table_name, (SELECT count(*) FROM zip_geolocation) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_geolocation) d) AS distinct_rows,
       (SELECT count(*) FROM zip_geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_geolocation) d) AS repeated_rows
UNION ALL
SELECT 'marketing_qualified_leads' AS table_name, (SELECT count(*) FROM marketing_qualified_leads) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_qualified_leads) d) AS distinct_rows,
       (SELECT count(*) FROM marketing_qualified_leads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_qualified_leads) d) AS repeated_rows
UNION ALL
SELECT 'closed_deals' AS table_name, (SELECT count(*) FROM closed_deals) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM closed_deals) d) AS distinct_rows,
       (SELECT count(*) FROM closed_deals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM closed_deals) d) AS repeated_rows
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation) d) AS distinct_rows,
       (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation) d) AS repeated_rows
