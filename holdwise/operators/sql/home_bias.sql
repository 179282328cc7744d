WITH world AS (
  SELECT DISTINCT w.year, t.iso, w.weight, w.weight_float
  FROM world_weights w JOIN country_tiers t ON t.iso3 = w.iso3
), home AS (
  SELECT institution_id, quarter, year, inst_country,
         coalesce(sum(CASE WHEN sec_country = inst_country THEN ctry_weight END), 0) AS homeweight
  FROM country_weights
  GROUP BY institution_id, quarter, year, inst_country
)
SELECT h.institution_id, h.quarter, h.inst_country, h.homeweight,
       h.homeweight - w.weight AS homebias,
       CASE WHEN 1 - w.weight <> 0 THEN (h.homeweight - w.weight) / (1 - w.weight) END AS homebias_norm,
       h.homeweight - w.weight_float AS homebias_float,
       CASE WHEN 1 - w.weight_float <> 0 THEN (h.homeweight - w.weight_float) / (1 - w.weight_float) END AS homebias_floatnorm
FROM home h JOIN world w ON w.iso = h.inst_country AND w.year = h.year
