-- uses: order_fact, training_cutoff
WITH hist AS (
    SELECT f.* FROM order_fact f, training_cutoff k WHERE f.purchased_at < k.cutoff
), ranked AS (
    SELECT customer_unique_id, review_score,
           row_number() OVER (PARTITION BY customer_unique_id
                              ORDER BY purchased_at DESC, order_id DESC, review_score ASC NULLS LAST) AS rn
    FROM hist
)
SELECT customer_unique_id, avg(review_score) AS avg_review_score,
       CAST(max(CASE WHEN rn = 1 AND review_score <= 2 THEN 1 ELSE 0 END) AS INTEGER) AS last_order_low_review_flag
FROM ranked
GROUP BY customer_unique_id
