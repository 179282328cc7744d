WITH held AS (
  SELECT f.holder_id, f.security_id, f.quarter // 100 * 4 + f.quarter % 100 AS t, f.quarter, f.dollarholding
  FROM filled_positions f WHERE f.source = 'fund' AND f.dollarholding > 0
), priced AS (
  SELECT n.security_id, n.quarter // 100 * 4 + n.quarter % 100 AS t, l.quarter AS later_quarter, l.adj_price / n.adj_price AS growth
  FROM security_market_cap n JOIN security_market_cap l
    ON l.security_id = n.security_id AND l.quarter = CASE WHEN n.quarter % 100 = 4 THEN n.quarter + 97 ELSE n.quarter + 1 END
  WHERE n.adj_price > 0 AND l.adj_price > 0
), sums AS (
  SELECT h.holder_id, p.later_quarter AS quarter,
         sum(h.dollarholding * p.growth) FILTER (h.t = p.t) AS grown, sum(h.dollarholding) FILTER (h.t = p.t + 1) AS later
  FROM held h JOIN priced p ON p.security_id = h.security_id AND h.t IN (p.t, p.t + 1)
  GROUP BY ALL
)
SELECT holder_id, quarter, CASE WHEN abs(later / grown - 1) < 1e-9 THEN 0 ELSE least(later / grown - 1, 1) END AS flow
FROM sums WHERE grown IS NOT NULL AND later IS NOT NULL
