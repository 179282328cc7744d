SELECT w.institution_id, w.quarter, sum(abs(w.weight - w.mktweight)) / 2 AS activeshare,
       e.entity_sub_type, e.iso_country AS inst_country
FROM portfolio_weights w LEFT JOIN entity_master e ON e.entity_id = w.institution_id
GROUP BY w.institution_id, w.quarter, e.entity_sub_type, e.iso_country
