SELECT inst_country, insttype, institution_id, entity_proper_name, aum
FROM (
  SELECT s.*, rank() OVER (PARTITION BY inst_country, insttype ORDER BY aum DESC) AS rk FROM scope_snapshot s
) x
WHERE rk = 1
