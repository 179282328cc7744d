WITH owned AS (
  SELECT *, CASE quarter % 100 WHEN 2 THEN quarter - 1 ELSE quarter - 2 END AS half,
         quarter // 100 * 100 + CASE quarter % 100 WHEN 2 THEN 6 ELSE 12 END AS month,
         CASE quarter % 100 WHEN 2 THEN quarter - 98 ELSE quarter - 2 END AS quarter_before
  FROM security_ownership WHERE quarter % 100 IN (2, 4)
), dated AS (
  SELECT *, CASE month % 100 WHEN 6 THEN month - 94 ELSE month - 6 END AS month_before,
         CASE month % 100 WHEN 6 THEN month + 6 ELSE month + 94 END AS month_after
  FROM owned
)
SELECT o.security_id, o.half, o.sec_country, o.io, p.io AS io_prev, o.io - p.io AS io_change,
       m.adj_price / nullif(b.adj_price, 0) - 1 AS ret_before, a.adj_price / nullif(m.adj_price, 0) - 1 AS ret_after
FROM dated o
LEFT JOIN security_ownership p ON p.security_id = o.security_id AND p.quarter = o.quarter_before
LEFT JOIN month_end_prices m ON m.security_id = o.security_id AND m.month = o.month
LEFT JOIN month_end_prices b ON b.security_id = o.security_id AND b.month = o.month_before
LEFT JOIN month_end_prices a ON a.security_id = o.security_id AND a.month = o.month_after
