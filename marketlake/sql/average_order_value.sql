-- uses: order_fact
SELECT CAST(avg(total_payment_value) AS DOUBLE) AS average_order_value
FROM (SELECT DISTINCT order_id, total_payment_value FROM order_fact) t
