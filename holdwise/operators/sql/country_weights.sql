SELECT g.institution_id, g.quarter, g.sec_country, CAST(g.quarter // 100 AS INTEGER) AS year, g.inst_country, g.is_dom,
       sum(g.dollarholding) / a.aum AS ctry_weight
FROM tag_geography g
JOIN (SELECT institution_id, quarter, sum(dollarholding) AS aum FROM tag_geography GROUP BY institution_id, quarter) a
  ON a.institution_id = g.institution_id AND a.quarter = g.quarter
WHERE a.aum <> 0
GROUP BY g.institution_id, g.quarter, g.sec_country, g.inst_country, g.is_dom, a.aum
