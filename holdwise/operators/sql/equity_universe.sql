SELECT s.security_id, s.issue_type, s.security_type, s.iso_country, s.mic_exchange_code,
       e.iso AS ex_country, s.company_id
FROM sec_coverage s
JOIN exchange_country e ON e.mic_exchange_code = s.mic_exchange_code
WHERE (s.issue_type IN ('EQ', 'AD') OR (s.issue_type = 'PF' AND s.security_type = 'PREFEQ'))
  AND EXISTS (SELECT 1 FROM security_prices p WHERE p.security_id = s.security_id)
