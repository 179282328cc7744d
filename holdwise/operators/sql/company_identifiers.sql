SELECT m.company_id, m.security_id, m.primary_listing_id,
       coalesce((SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'isin' AND c.symbol_id = m.security_id),
                (SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'xc_isin' AND c.symbol_id = m.security_id)) AS isin,
       (SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'cusip' AND c.symbol_id = m.security_id) AS cusip,
       (SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'sedol' AND c.symbol_id = m.primary_listing_id) AS sedol,
       (SELECT min(c.code_value) FROM sec_codes c WHERE c.code_type = 'ticker_region' AND c.symbol_id = m.primary_listing_id) AS ticker_region
FROM company_security_map m
