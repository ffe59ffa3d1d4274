-- uses: stg_order_reviews
WITH r AS (
    SELECT DISTINCT review_id, order_id, review_score, review_creation_at, review_answered_at FROM stg_order_reviews
), s AS (
    SELECT *, date_diff('second', review_creation_at, review_answered_at) AS secs FROM r
)
SELECT CAST(date_trunc('month', review_creation_at) AS DATE) AS creation_month, review_score,
       count(*) AS n_reviews,
       CASE WHEN count(secs) > 0 THEN CAST(sum(secs) AS DOUBLE) / (count(secs) * 3600) END AS avg_answer_hours,
       count(*) FILTER (WHERE secs <= 48 * 3600) AS answered_within_48h
FROM s
GROUP BY 1, 2
