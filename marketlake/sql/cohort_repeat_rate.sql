-- uses: stg_orders, stg_customers
WITH purchases AS (
    SELECT c.customer_unique_id, o.purchased_at
    FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
    WHERE c.customer_unique_id IS NOT NULL AND o.purchased_at IS NOT NULL
), firsts AS (
    SELECT customer_unique_id, min(purchased_at) AS first_at FROM purchases GROUP BY customer_unique_id
), nexts AS (
    SELECT f.customer_unique_id, f.first_at, min(p.purchased_at) FILTER (WHERE p.purchased_at > f.first_at) AS next_at
    FROM firsts f JOIN purchases p ON f.customer_unique_id = p.customer_unique_id
    GROUP BY f.customer_unique_id, f.first_at
), cohorts AS (
    SELECT CAST(date_trunc('month', first_at) AS DATE) AS cohort_month, count(*) AS n_people,
           count(*) FILTER (WHERE next_at < first_at + INTERVAL 1 MONTH) AS r1,
           count(*) FILTER (WHERE next_at < first_at + INTERVAL 3 MONTH) AS r3,
           count(*) FILTER (WHERE next_at < first_at + INTERVAL 6 MONTH) AS r6
    FROM nexts GROUP BY 1
), ends AS (
    SELECT CAST(max(purchased_at) AS DATE) AS last_day FROM purchases
)
SELECT cohort_month, n_people,
       CASE WHEN cohort_month + INTERVAL 2 MONTH <= last_day THEN r1 END AS returned_1m,
       CASE WHEN cohort_month + INTERVAL 4 MONTH <= last_day THEN r3 END AS returned_3m,
       CASE WHEN cohort_month + INTERVAL 7 MONTH <= last_day THEN r6 END AS returned_6m
FROM cohorts, ends
