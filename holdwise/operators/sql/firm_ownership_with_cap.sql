SELECT o.*, e.entity_proper_name, f.mktcap_usd AS mktcap
FROM firm_ownership o
JOIN firm_market_cap f ON f.company_id = o.company_id AND f.quarter = o.quarter AND f.eoq = 1
LEFT JOIN entity_master e ON e.entity_id = o.company_id
