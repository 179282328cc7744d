SELECT s.company_id, s.security_id
FROM sec_coverage s
WHERE s.primary_equity_id = s.security_id AND s.company_id IS NOT NULL
  AND s.company_id IN (SELECT company_id FROM adjusted_firm_holdings)
