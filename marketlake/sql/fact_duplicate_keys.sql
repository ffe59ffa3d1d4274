-- uses: order_fact
SELECT order_id, order_item_id, count(*) AS n_rows
FROM order_fact GROUP BY order_id, order_item_id HAVING count(*) > 1
