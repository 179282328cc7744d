SELECT a.institution_id, a.quarter, a.aum,
       CAST(coalesce(c.iscountry, 0) AS INTEGER) AS iscountry,
       CAST(coalesce(r.isregion, 0) AS INTEGER) AS isregion,
       CAST(1 - coalesce(c.iscountry, 0) - coalesce(r.isregion, 0) AS INTEGER) AS isglobal,
       c.top_country, c.maxctryweight, r.top_region, r.maxregionweight, e.iso_country AS inst_country
FROM aum_by_destination a
LEFT JOIN dominant_country c ON c.institution_id = a.institution_id AND c.quarter = a.quarter
LEFT JOIN dominant_region r ON r.institution_id = a.institution_id AND r.quarter = a.quarter
LEFT JOIN entity_master e ON e.entity_id = a.institution_id
