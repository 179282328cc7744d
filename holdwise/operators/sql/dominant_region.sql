SELECT x.institution_id, x.quarter, x.region AS top_region, x.region_weight AS maxregionweight,
       CAST(CASE WHEN x.region_weight >= 0.8 AND coalesce(c.iscountry, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS isregion
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY institution_id, quarter ORDER BY region_weight DESC, region ASC) AS rn
  FROM region_weights w
) x
LEFT JOIN dominant_country c ON c.institution_id = x.institution_id AND c.quarter = x.quarter
WHERE x.rn = 1
