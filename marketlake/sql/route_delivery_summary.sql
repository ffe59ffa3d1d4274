-- uses: delivery_performance
SELECT seller_state, customer_state, count(*) AS n_rows,
       CASE WHEN count(is_late) > 0 THEN (count(*) FILTER (WHERE is_late)) / count(is_late) END AS late_share,
       avg(distance_km) AS avg_distance_km, avg(carrier_transit_days) AS avg_transit_days
FROM delivery_performance GROUP BY seller_state, customer_state
