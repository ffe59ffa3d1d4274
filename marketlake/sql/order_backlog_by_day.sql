WITH calendar AS (
  SELECT CAST(unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM order_headers
), backlog AS (
  SELECT c.day, o.order_delivered_carrier_date < c.day + 1 AS handed, o.order_estimated_delivery_date < c.day + 1 AS late
  FROM calendar c
  JOIN order_headers o ON o.order_purchase_timestamp < c.day + 1
   AND (o.order_delivered_customer_date IS NULL OR o.order_delivered_customer_date >= c.day + 1)
   AND coalesce(lower(o.order_status), '') NOT IN ('canceled', 'unavailable')
)
SELECT c.day, count(b.day) FILTER (b.handed IS NOT TRUE) AS n_waiting,
       count(b.day) FILTER (b.handed) AS n_in_transit, count(b.day) FILTER (b.late) AS n_overdue
FROM calendar c LEFT JOIN backlog b ON b.day = c.day
GROUP BY c.day
