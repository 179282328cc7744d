SELECT security_id, quarter, own_mktcap, adj_price, adj_shares_outstanding
FROM month_end_prices
WHERE eoq = 1 AND own_mktcap IS NOT NULL
