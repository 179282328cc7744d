SELECT m.security_id, s.company_id, e.entity_proper_name,
       coalesce((SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'isin' AND c.symbol_id = m.security_id),
                (SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'xc_isin' AND c.symbol_id = m.security_id)) AS isin,
       (SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'cusip' AND c.symbol_id = m.security_id) AS cusip,
       (SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'sedol' AND c.symbol_id = s.primary_listing_id) AS sedol,
       (SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'ticker_region' AND c.symbol_id = s.primary_listing_id) AS ticker_region
FROM security_master m
JOIN sec_coverage s ON s.security_id = m.security_id AND s.company_id IS NOT NULL
LEFT JOIN entity_master e ON e.entity_id = s.company_id
