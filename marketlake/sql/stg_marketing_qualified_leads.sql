SELECT mql_id, CAST(first_contact_date AS DATE) AS first_contact_date, landing_page_id, origin
FROM marketing_qualified_leads
