-- uses: order_fact
SELECT customer_unique_id, CAST(sum(total_payment_value) AS DECIMAL(28,2)) AS total_spent
FROM (SELECT DISTINCT order_id, customer_unique_id, total_payment_value FROM order_fact) t
GROUP BY customer_unique_id
ORDER BY total_spent DESC NULLS FIRST, customer_unique_id ASC NULLS LAST
LIMIT 10
