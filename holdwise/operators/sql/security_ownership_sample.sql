SELECT o.* FROM security_ownership o
WHERE EXISTS (
  SELECT 1 FROM entity_master e JOIN country_tiers t ON t.iso = e.iso_country
  WHERE e.entity_id = o.company_id AND e.primary_sic_code IS NOT NULL AND e.primary_sic_code <> '6798'
)
