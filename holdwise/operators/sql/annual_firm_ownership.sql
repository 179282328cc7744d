SELECT o.*, CAST(o.quarter // 100 AS INTEGER) AS year, o.quarter AS maxqtr,
       CASE WHEN o.sec_country = 'US' THEN 'US' ELSE t.isem END AS market
FROM firm_ownership_sample o
JOIN (SELECT company_id, quarter // 100 AS y, max(quarter) AS q FROM firm_ownership_sample GROUP BY company_id, quarter // 100) m
  ON m.company_id = o.company_id AND m.q = o.quarter
LEFT JOIN country_tiers t ON t.iso = o.sec_country
