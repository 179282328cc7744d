SELECT h.institution_id, m.company_id, h.quarter, sum(h.io_firm) AS io_firm, sum(h.dollarholding) AS dollarholding,
       ie.iso_country AS inst_country, ce.iso_country AS sec_country, ie.entity_sub_type,
       CAST(c.cat AS INTEGER) AS cat_institution,
       CASE WHEN t.region IN ('North America', 'Europe') THEN t.region ELSE 'Others' END AS inst_origin
FROM holdings_panel h
JOIN security_master m ON m.security_id = h.security_id
JOIN entity_master ie ON ie.entity_id = h.institution_id
JOIN country_tiers t ON t.iso = ie.iso_country
JOIN entity_master ce ON ce.entity_id = m.company_id
JOIN investor_categories c ON c.code = ie.entity_sub_type
WHERE h.io_firm IS NOT NULL
GROUP BY h.institution_id, m.company_id, h.quarter, ie.iso_country, ce.iso_country, ie.entity_sub_type, c.cat, t.region
