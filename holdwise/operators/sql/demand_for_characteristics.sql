WITH traits AS (
  SELECT n.security_id, n.quarter, ln(n.own_mktcap) AS size, n.adj_price / b.adj_price - 1 AS gain
  FROM security_market_cap n JOIN security_market_cap b ON b.security_id = n.security_id AND b.quarter = n.quarter - 100
  WHERE n.own_mktcap > 0 AND n.adj_price > 0 AND b.adj_price > 0
), held AS (
  SELECT p.institution_id, p.quarter, ln(p.dollarholding) AS held, t.size, t.gain
  FROM holdings_panel p JOIN traits t ON t.security_id = p.security_id AND t.quarter = p.quarter
  WHERE p.dollarholding > 0
), correlations AS (
  SELECT institution_id, quarter, count(*) AS n_positions, corr(held, size) AS hs, corr(held, gain) AS hg, corr(size, gain) AS sg,
         stddev_pop(held) AS dh, stddev_pop(size) AS ds, stddev_pop(gain) AS dg
  FROM held GROUP BY institution_id, quarter HAVING count(*) >= 10
)
SELECT institution_id, quarter, n_positions,
       (hs - hg * sg) / (1 - sg * sg) * dh / ds AS b_size,
       (hg - hs * sg) / (1 - sg * sg) * dh / dg AS b_return,
       (hs * hs + hg * hg - 2 * hs * hg * sg) / (1 - sg * sg) AS r2
FROM correlations
