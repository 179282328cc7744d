SELECT security_id, month,
       CAST(year(price_date) * 100 + quarter(price_date) AS INTEGER) AS quarter,
       CAST(CASE WHEN month(price_date) IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS INTEGER) AS eoq,
       price_date, adj_price, adj_shares_outstanding,
       adj_price * adj_shares_outstanding / 1e6 AS own_mktcap
FROM (
  SELECT p.*, CAST(year(price_date) * 100 + month(price_date) AS INTEGER) AS month,
         row_number() OVER (PARTITION BY security_id, year(price_date) * 100 + month(price_date)
                            ORDER BY price_date DESC, adj_price DESC NULLS LAST,
                                     adj_shares_outstanding DESC NULLS LAST) AS rn
  FROM security_prices p
) x
WHERE rn = 1
