SELECT e.entity_id, e.entity_sub_type, c.cat AS cat_institution,
       CAST(CASE WHEN c.cat IS NULL THEN NULL
                 WHEN c.cat <= 4 AND e.entity_sub_type <> 'CP' THEN 1 ELSE 0 END AS INTEGER) AS is_active,
       e.iso_country, t.iso3, t.region, t.isem,
       CAST(CASE WHEN t.iso IS NULL THEN 0 ELSE 1 END AS INTEGER) AS in_lookup
FROM entity_master e
LEFT JOIN investor_categories c ON c.code = e.entity_sub_type
LEFT JOIN country_tiers t ON t.iso = e.iso_country
