SELECT u.company_id, u.security_id, s.primary_listing_id, u.origin
FROM (
  SELECT company_id, security_id, 'principal' AS origin FROM principal_securities
  UNION ALL
  SELECT company_id, security_id, 'fallback' AS origin FROM fallback_securities
) u
LEFT JOIN sec_coverage s ON s.security_id = u.security_id
