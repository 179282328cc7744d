SELECT c.institution_id, c.security_id, c.quarter, c.adj_holding AS nshares, c.adj_price AS price,
       p.adj_holding AS nshares_lag, p.adj_price AS price_lag,
       abs((c.adj_holding - p.adj_holding) * c.adj_price) AS trade,
       CASE WHEN c.adj_holding > p.adj_holding THEN abs((c.adj_holding - p.adj_holding) * c.adj_price) ELSE 0 END AS trade_buy,
       CASE WHEN c.adj_holding < p.adj_holding THEN abs((c.adj_holding - p.adj_holding) * c.adj_price) ELSE 0 END AS trade_sell,
       (c.adj_holding * c.adj_price + p.adj_holding * p.adj_price) / 2 AS aum
FROM holdings_panel c
JOIN holdings_panel p
  ON p.institution_id = c.institution_id AND p.security_id = c.security_id
 AND p.quarter = CASE WHEN c.quarter % 100 = 1 THEN c.quarter - 97 ELSE c.quarter - 1 END
WHERE p.adj_holding IS NOT NULL AND p.adj_holding <> 0 AND p.adj_price IS NOT NULL
