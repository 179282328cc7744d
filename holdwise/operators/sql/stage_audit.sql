SELECT 'fund_holdings' AS table_name, count(*) AS n_rows, count(DISTINCT security_id) AS n_securities,
       count(DISTINCT fund_id) AS n_holders,
       count(*) FILTER (WHERE adj_holding IS NULL) AS n_null_value,
       count(*) FILTER (WHERE adj_holding = 0) AS n_zero,
       count(*) FILTER (WHERE adj_holding < 0) AS n_negative,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fund_holdings) x) AS n_repeated
FROM fund_holdings
UNION ALL
SELECT 'filer_holdings', count(*), count(DISTINCT security_id), count(DISTINCT filer_id),
       count(*) FILTER (WHERE adj_holding IS NULL), count(*) FILTER (WHERE adj_holding = 0),
       count(*) FILTER (WHERE adj_holding < 0),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM filer_holdings) x)
FROM filer_holdings
UNION ALL
SELECT 'security_prices', count(*), count(DISTINCT security_id), CAST(NULL AS BIGINT),
       count(*) FILTER (WHERE adj_price IS NULL), count(*) FILTER (WHERE adj_shares_outstanding = 0),
       count(*) FILTER (WHERE adj_price < 0),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM security_prices) x)
FROM security_prices
