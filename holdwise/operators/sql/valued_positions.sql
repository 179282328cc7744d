SELECT l.source, l.holder_id, l.security_id, l.quarter, l.month, m.company_id, l.adj_holding, p.adj_price,
       l.adj_holding * p.adj_price / 1e6 AS dollarholding,
       CASE WHEN p.adj_shares_outstanding <> 0 THEN l.adj_holding / p.adj_shares_outstanding END AS io_sec,
       CASE WHEN f.mktcap_usd <> 0 THEN (l.adj_holding * p.adj_price / 1e6) / f.mktcap_usd END AS io_firm,
       p.own_mktcap AS sec_mv
FROM latest_reports l
JOIN security_master m ON m.security_id = l.security_id
JOIN month_end_prices p ON p.security_id = l.security_id AND p.month = l.month
JOIN firm_market_cap f ON f.company_id = m.company_id AND f.month = l.month
