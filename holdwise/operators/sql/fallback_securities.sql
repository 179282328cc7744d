SELECT s.company_id, s.security_id, s.active_flag, s.security_type
FROM sec_coverage s
WHERE s.security_type IN ('SHARE', 'PREFEQ')
  AND s.company_id IN (SELECT company_id FROM adjusted_firm_holdings)
  AND NOT EXISTS (SELECT 1 FROM principal_securities p WHERE p.company_id = s.company_id)
