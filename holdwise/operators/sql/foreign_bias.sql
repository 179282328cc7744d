WITH world AS (
  SELECT DISTINCT w.year, t.iso, w.weight
  FROM world_weights w JOIN country_tiers t ON t.iso3 = w.iso3
)
SELECT c.institution_id, c.quarter, c.sec_country, c.inst_country, c.ctry_weight, w.weight AS world_weight,
       CASE WHEN c.ctry_weight > w.weight AND 1 - w.weight <> 0 THEN (c.ctry_weight - w.weight) / (1 - w.weight)
            WHEN c.ctry_weight < w.weight AND w.weight <> 0 THEN (c.ctry_weight - w.weight) / w.weight END AS foreignbias
FROM country_weights c JOIN world w ON w.iso = c.sec_country AND w.year = c.year
