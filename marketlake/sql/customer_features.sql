-- uses: order_fact, training_cutoff, review_features, category_affinity, future_labels
WITH base AS (
    SELECT f.customer_unique_id,
           CAST(CAST(any_value(k.cutoff) AS DATE) - CAST(max(f.purchased_at) AS DATE) AS INTEGER) AS recency,
           count(DISTINCT f.order_id) AS frequency,
           CAST(sum(f.total_payment_value) AS DECIMAL(28,2)) AS monetary
    FROM order_fact f, training_cutoff k
    WHERE f.purchased_at < k.cutoff
    GROUP BY f.customer_unique_id
)
SELECT b.customer_unique_id, b.recency, b.frequency, b.monetary, rv.avg_review_score,
       rv.last_order_low_review_flag, ca.number_of_unique_product_categories,
       ca.most_frequent_product_category, fl.will_return_in_6m
FROM base b
JOIN review_features rv ON b.customer_unique_id IS NOT DISTINCT FROM rv.customer_unique_id
LEFT JOIN category_affinity ca ON b.customer_unique_id = ca.customer_unique_id
JOIN future_labels fl ON b.customer_unique_id IS NOT DISTINCT FROM fl.customer_unique_id
