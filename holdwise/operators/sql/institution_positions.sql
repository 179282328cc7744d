WITH mapped AS (
  SELECT f.source, r.institution_id, f.security_id, f.quarter, f.adj_price, f.adj_holding, f.io_sec, f.io_firm, f.dollarholding
  FROM filled_positions f JOIN filer_registry r ON f.source = 'filer' AND r.filer_id = f.holder_id
  UNION ALL
  SELECT f.source, r.institution_id, f.security_id, f.quarter, f.adj_price, f.adj_holding, f.io_sec, f.io_firm, f.dollarholding
  FROM filled_positions f JOIN fund_registry r ON f.source = 'fund' AND r.fund_id = f.holder_id
  WHERE r.institution_id IS NOT NULL
)
SELECT source, institution_id, security_id, quarter, adj_price,
       sum(adj_holding) AS adj_holding, sum(io_sec) AS io_sec, sum(io_firm) AS io_firm, sum(dollarholding) AS dollarholding
FROM mapped
GROUP BY source, institution_id, security_id, quarter, adj_price
HAVING sum(dollarholding) IS NOT NULL AND sum(dollarholding) <> 0
