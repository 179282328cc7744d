WITH trades AS (
  SELECT f.security_id, w.quarter, w.flow, w.flow * f.io_sec AS io
  FROM filled_positions f
  JOIN fund_flows w ON w.holder_id = f.holder_id AND f.quarter = CASE WHEN w.quarter % 100 = 1 THEN w.quarter - 97 ELSE w.quarter - 1 END
  JOIN security_market_cap n ON n.security_id = f.security_id AND n.quarter = f.quarter AND n.adj_price > 0
  JOIN security_market_cap l ON l.security_id = f.security_id AND l.quarter = w.quarter AND l.adj_price > 0
  WHERE f.source = 'fund' AND f.dollarholding > 0
)
SELECT security_id, quarter, count(*) FILTER (flow > 0) AS n_inflow, count(*) FILTER (flow < 0) AS n_outflow,
       coalesce(sum(greatest(io, 0)), 0) AS io_bought, coalesce(sum(greatest(-io, 0)), 0) AS io_sold
FROM trades GROUP BY security_id, quarter
