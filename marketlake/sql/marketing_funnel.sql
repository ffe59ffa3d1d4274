-- uses: stg_marketing_qualified_leads, stg_closed_deals
SELECT l.mql_id, l.first_contact_date, l.origin AS lead_source, d.seller_id, d.lead_type, d.business_segment,
       CAST(d.won_date AS DATE) AS won_date,
       CAST(CAST(d.won_date AS DATE) - l.first_contact_date AS INTEGER) AS days_from_lead_to_close
FROM stg_marketing_qualified_leads l
LEFT JOIN stg_closed_deals d ON l.mql_id = d.mql_id
