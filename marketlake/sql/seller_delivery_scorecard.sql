-- uses: delivery_performance, seller_dimension
WITH stats AS (
    SELECT seller_id, count(*) AS n_orders, count(*) FILTER (WHERE is_late) AS n_late,
           count(is_late) AS known, avg(seller_handling_days) AS avg_handling_days,
           avg(carrier_transit_days) AS avg_transit_days, avg(distance_km) AS avg_distance_km
    FROM delivery_performance WHERE seller_id IS NOT NULL GROUP BY seller_id
), src AS (
    SELECT seller_id, lead_source,
           row_number() OVER (PARTITION BY seller_id ORDER BY won_date ASC NULLS LAST, lead_source ASC NULLS LAST) AS rn
    FROM seller_dimension
)
SELECT s.seller_id, s.n_orders, s.n_late,
       CASE WHEN s.known > 0 THEN s.n_late / s.known END AS late_share,
       s.avg_handling_days, s.avg_transit_days, s.avg_distance_km, src.lead_source
FROM stats s LEFT JOIN src ON s.seller_id = src.seller_id AND src.rn = 1
