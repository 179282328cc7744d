WITH aum AS (
  SELECT institution_id, quarter, sum(dollarholding) AS aum FROM tag_geography GROUP BY institution_id, quarter
), total AS (
  SELECT h.institution_id, h.quarter, sum(CASE WHEN k.own_mktcap >= 0 THEN k.own_mktcap END) AS totalmktcap
  FROM holdings_panel h
  LEFT JOIN security_market_cap k ON k.security_id = h.security_id AND k.quarter = h.quarter
  GROUP BY h.institution_id, h.quarter
)
SELECT g.institution_id, g.security_id, g.quarter,
       CASE WHEN a.aum <> 0 THEN g.dollarholding / a.aum END AS weight,
       k.own_mktcap, t.totalmktcap,
       CASE WHEN t.totalmktcap <> 0 THEN k.own_mktcap / t.totalmktcap END AS mktweight
FROM tag_geography g
JOIN aum a ON a.institution_id = g.institution_id AND a.quarter = g.quarter
LEFT JOIN total t ON t.institution_id = g.institution_id AND t.quarter = g.quarter
LEFT JOIN security_market_cap k ON k.security_id = g.security_id AND k.quarter = g.quarter
