-- uses: stg_order_items, stg_orders
WITH monthly AS (
    SELECT i.seller_id, CAST(date_trunc('month', o.purchased_at) AS DATE) AS sales_month,
           CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE o.purchased_at IS NOT NULL
    GROUP BY 1, 2
), gaps AS (
    SELECT *, CAST(date_diff('month', lag(sales_month) OVER (PARTITION BY seller_id ORDER BY sales_month), sales_month) - 1 AS INTEGER) AS gap
    FROM monthly
), latest AS (
    SELECT max(sales_month) AS m FROM monthly
)
SELECT g.seller_id, min(g.sales_month) AS first_sale_month, max(g.sales_month) AS last_sale_month,
       count(*) AS active_months, CAST(sum(g.revenue) AS DECIMAL(28,2)) AS item_revenue, max(g.gap) AS longest_gap_months,
       CAST(date_diff('month', max(g.sales_month), any_value(l.m)) AS INTEGER) AS months_since_last_sale,
       date_diff('month', max(g.sales_month), any_value(l.m)) >= 3 AS is_lapsed
FROM gaps g, latest l
GROUP BY g.seller_id
