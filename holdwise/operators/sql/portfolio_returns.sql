WITH priced AS (
  SELECT security_id, quarter // 100 * 4 + quarter % 100 AS t, own_mktcap, adj_price FROM security_market_cap WHERE adj_price > 0
), held AS (
  SELECT p.institution_id, p.quarter, p.dollarholding, n.own_mktcap, l.adj_price / n.adj_price AS growth
  FROM holdings_panel p
  LEFT JOIN (priced n JOIN priced l ON l.security_id = n.security_id AND l.t = n.t + 1)
    ON n.security_id = p.security_id AND n.t = p.quarter // 100 * 4 + p.quarter % 100
  WHERE p.dollarholding > 0
)
SELECT institution_id, CASE WHEN quarter % 100 = 4 THEN quarter + 97 ELSE quarter + 1 END AS quarter, count(growth) AS n_positions,
       sum(dollarholding * (growth - 1)) / sum(dollarholding) FILTER (growth IS NOT NULL) AS ret,
       sum(own_mktcap * (growth - 1)) / nullif(sum(own_mktcap) FILTER (growth IS NOT NULL), 0) AS benchmark_ret,
       sum(dollarholding) FILTER (growth IS NOT NULL) / sum(dollarholding) AS coverage
FROM held GROUP BY institution_id, held.quarter HAVING count(growth) > 0
