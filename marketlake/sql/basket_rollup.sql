-- uses: stg_order_items
SELECT order_id, seller_id, count(order_item_id) AS number_of_items,
       CAST(sum(price) AS DECIMAL(28,2)) AS total_price,
       CAST(sum(freight_value) AS DECIMAL(28,2)) AS total_freight_value
FROM stg_order_items
GROUP BY order_id, seller_id
