SELECT s.institution_id, e.entity_proper_name, s.inst_country,
       CASE WHEN s.iscountry = 1 THEN 'ctry fund' WHEN s.isregion = 1 THEN 'region fund' ELSE 'global fund' END AS insttype,
       s.aum
FROM investor_scope s
LEFT JOIN entity_master e ON e.entity_id = s.institution_id
WHERE s.quarter = 202304
ORDER BY insttype ASC, s.aum DESC
