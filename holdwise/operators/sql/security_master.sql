SELECT u.security_id, coalesce(d.company_id, u.company_id) AS company_id, u.iso_country, u.ex_country,
       u.issue_type, u.security_type,
       CAST(CASE WHEN u.iso_country = u.ex_country THEN 1 ELSE 0 END AS INTEGER) AS islocal,
       CAST(CASE WHEN u.issue_type = 'AD' THEN 1 ELSE 0 END AS INTEGER) AS isdr,
       t.termination_date, t.maxofqtr, n.entity_proper_name AS company_name
FROM equity_universe u
JOIN security_termination t ON t.security_id = u.security_id
LEFT JOIN dual_listings d ON d.alias_id = u.company_id
LEFT JOIN entity_master n ON n.entity_id = coalesce(d.company_id, u.company_id)
WHERE u.company_id IS NOT NULL
