SELECT h.institution_id, h.security_id, h.quarter, h.dollarholding,
       ce.iso_country AS sec_country, ie.iso_country AS inst_country, st.isem,
       CASE WHEN it.region IN ('North America', 'Europe') THEN it.region ELSE 'Others' END AS inst_origin,
       CAST(CASE WHEN ce.iso_country = ie.iso_country THEN 1 ELSE 0 END AS INTEGER) AS is_dom,
       CAST(CASE WHEN ce.iso_country <> ie.iso_country AND st.isem = 'DM' THEN 1 ELSE 0 END AS INTEGER) AS is_dm,
       CAST(CASE WHEN ce.iso_country <> ie.iso_country AND st.isem = 'EM' THEN 1 ELSE 0 END AS INTEGER) AS is_em,
       CAST(CASE WHEN ce.iso_country <> ie.iso_country AND st.isem = 'FM' THEN 1 ELSE 0 END AS INTEGER) AS is_fm
FROM holdings_panel h
JOIN security_master m ON m.security_id = h.security_id
JOIN entity_master ce ON ce.entity_id = m.company_id
JOIN country_tiers st ON st.iso = ce.iso_country
JOIN entity_master ie ON ie.entity_id = h.institution_id
JOIN country_tiers it ON it.iso = ie.iso_country
