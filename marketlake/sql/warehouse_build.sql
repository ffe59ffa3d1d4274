-- uses: order_fact, delivery_performance, customer_lifetime_value, customer_features, seller_dimension, product_features, user_item_interactions
SELECT 'order_fact' AS mart_name, count(*) AS row_count FROM order_fact
UNION ALL SELECT 'delivery_performance', count(*) FROM delivery_performance
UNION ALL SELECT 'customer_lifetime_value', count(*) FROM customer_lifetime_value
UNION ALL SELECT 'customer_features', count(*) FROM customer_features
UNION ALL SELECT 'seller_dimension', count(*) FROM seller_dimension
UNION ALL SELECT 'product_features', count(*) FROM product_features
UNION ALL SELECT 'user_item_interactions', count(*) FROM user_item_interactions
