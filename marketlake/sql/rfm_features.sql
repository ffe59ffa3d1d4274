-- uses: order_fact, training_cutoff
WITH hist AS (
    SELECT DISTINCT f.customer_unique_id, f.order_id, f.purchased_at, f.total_payment_value
    FROM order_fact f, training_cutoff k WHERE f.purchased_at < k.cutoff
)
SELECT h.customer_unique_id,
       CAST(CAST(any_value(k.cutoff) AS DATE) - CAST(max(h.purchased_at) AS DATE) AS INTEGER) AS recency,
       count(DISTINCT h.order_id) AS frequency,
       CAST(sum(h.total_payment_value) AS DECIMAL(28,2)) AS monetary
FROM hist h, training_cutoff k
GROUP BY h.customer_unique_id
