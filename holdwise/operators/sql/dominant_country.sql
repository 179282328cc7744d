SELECT institution_id, quarter, sec_country AS top_country, ctry_weight AS maxctryweight,
       CAST(CASE WHEN ctry_weight >= 0.9 THEN 1 ELSE 0 END AS INTEGER) AS iscountry
FROM (
  SELECT w.*, row_number() OVER (PARTITION BY institution_id, quarter ORDER BY ctry_weight DESC, sec_country ASC) AS rn
  FROM country_weights w
) x
WHERE rn = 1
