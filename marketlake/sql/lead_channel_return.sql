WITH won AS (
    SELECT l.origin, l.mql_id, d.seller_id, d.won_date,
           date_diff('day', CAST(l.first_contact_date AS DATE), CAST(d.won_date AS DATE)) AS days
    FROM marketing_qualified_leads l JOIN closed_deals d ON d.mql_id = l.mql_id
), owners AS (
    SELECT * FROM won WHERE seller_id IS NOT NULL AND won_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY won_date, mql_id) = 1
), sales AS (
    SELECT w.origin, i.seller_id, i.price
    FROM owners w JOIN order_items i ON i.seller_id = w.seller_id JOIN order_headers o ON o.order_id = i.order_id
    WHERE o.order_purchase_timestamp >= w.won_date
), sources AS (
    SELECT origin, count(*) AS n_leads FROM marketing_qualified_leads GROUP BY origin
)
SELECT s.origin AS lead_source, n_leads,
       (SELECT count(DISTINCT mql_id) FROM won WHERE won.origin IS NOT DISTINCT FROM s.origin) AS n_won,
       (SELECT count(DISTINCT mql_id) FROM won WHERE won.origin IS NOT DISTINCT FROM s.origin) / n_leads AS won_share,
       (SELECT avg(days) FROM won WHERE won.origin IS NOT DISTINCT FROM s.origin) AS mean_days_to_close,
       (SELECT count(DISTINCT seller_id) FROM sales WHERE sales.origin IS NOT DISTINCT FROM s.origin) AS n_selling_sellers,
       (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) FROM sales WHERE sales.origin IS NOT DISTINCT FROM s.origin) AS revenue
FROM sources s
