SELECT m.company_id, p.month, p.quarter, p.eoq, sum(p.own_mktcap) AS mktcap_usd
FROM month_end_prices p
JOIN security_master m ON m.security_id = p.security_id
WHERE m.issue_type <> 'AD' AND m.security_type IS NOT NULL AND m.security_type <> 'TEMP'
GROUP BY m.company_id, p.month, p.quarter, p.eoq
HAVING sum(p.own_mktcap) > 0
