SELECT g.institution_id, g.quarter, t.region, sum(g.dollarholding) / a.aum AS region_weight
FROM tag_geography g
JOIN country_tiers t ON t.iso = g.sec_country
JOIN (SELECT institution_id, quarter, sum(dollarholding) AS aum FROM tag_geography GROUP BY institution_id, quarter) a
  ON a.institution_id = g.institution_id AND a.quarter = g.quarter
WHERE a.aum <> 0
GROUP BY g.institution_id, g.quarter, t.region, a.aum
