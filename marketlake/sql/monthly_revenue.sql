-- uses: order_fact
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS sales_month,
       CAST(sum(price) AS DECIMAL(28,2)) AS monthly_revenue
FROM order_fact GROUP BY 1 ORDER BY 1 ASC NULLS LAST
