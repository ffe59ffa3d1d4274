-- uses: rfm_features, future_labels
SELECT r.customer_unique_id, r.recency, r.frequency, r.monetary, f.future_6m_revenue
FROM rfm_features r
JOIN future_labels f ON r.customer_unique_id IS NOT DISTINCT FROM f.customer_unique_id
