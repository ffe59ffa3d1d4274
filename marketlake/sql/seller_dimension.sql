-- uses: stg_sellers, marketing_funnel
SELECT s.seller_id, s.city AS seller_city, s.state AS seller_state, f.lead_source, f.lead_type,
       f.business_segment, f.first_contact_date, f.won_date, f.days_from_lead_to_close
FROM stg_sellers s
LEFT JOIN marketing_funnel f ON s.seller_id = f.seller_id
