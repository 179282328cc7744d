WITH rows_ AS (
  SELECT source, holder_id, security_id, quarter, adj_holding, io_sec, io_firm, 0 AS filled FROM clean_positions
  UNION ALL
  SELECT c.source, c.holder_id, c.security_id, g.quarter, c.adj_holding, c.io_sec, c.io_firm, 1 AS filled
  FROM gap_fill_plan g
  JOIN clean_positions c ON c.source = g.source AND c.holder_id = g.holder_id AND c.quarter = g.last_qtr
  JOIN security_master m ON m.security_id = c.security_id
  WHERE g.fill = 1 AND m.maxofqtr > g.quarter
)
SELECT r.source, r.holder_id, r.security_id, r.quarter, r.adj_holding, r.io_sec, r.io_firm, k.adj_price,
       r.io_sec * k.own_mktcap AS dollarholding, CAST(r.filled AS INTEGER) AS filled
FROM rows_ r
JOIN security_market_cap k ON k.security_id = r.security_id AND k.quarter = r.quarter
WHERE r.io_sec * k.own_mktcap IS NOT NULL AND r.io_sec * k.own_mktcap <> 0
