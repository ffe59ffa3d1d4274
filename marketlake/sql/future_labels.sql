-- uses: order_fact, training_cutoff
WITH people AS (
    SELECT DISTINCT f.customer_unique_id FROM order_fact f, training_cutoff k WHERE f.purchased_at < k.cutoff
), fut AS (
    SELECT customer_unique_id, sum(total_payment_value) AS revenue
    FROM (SELECT DISTINCT f.order_id, f.customer_unique_id, f.total_payment_value, f.purchased_at
          FROM order_fact f, training_cutoff k
          WHERE f.purchased_at >= k.cutoff AND f.purchased_at < k.window_end) t
    GROUP BY customer_unique_id
)
SELECT p.customer_unique_id,
       CAST(coalesce(fut.revenue, 0) AS DECIMAL(28,2)) AS future_6m_revenue,
       CASE WHEN fut.customer_unique_id IS NOT NULL THEN 1 ELSE 0 END AS will_return_in_6m
FROM people p LEFT JOIN fut ON p.customer_unique_id = fut.customer_unique_id
