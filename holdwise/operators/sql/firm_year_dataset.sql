WITH chosen AS (
  SELECT c.company_id, c.security_id, c.isin, c.cusip, c.sedol, c.ticker_region
  FROM company_identifiers c LEFT JOIN sec_coverage s ON s.security_id = c.security_id
  QUALIFY row_number() OVER (
    PARTITION BY c.company_id
    ORDER BY (s.active_flag = 1) IS NOT TRUE, (s.security_type = 'SHARE') IS NOT TRUE, c.security_id
  ) = 1
)
SELECT a.company_id, a.year, a.quarter, a.entity_proper_name, a.sec_country, a.market, a.mktcap, a.io, a.io_dom, a.io_for,
       (SELECT count(*) FROM block_holders b WHERE b.company_id = a.company_id AND b.quarter = a.quarter) AS n_blocks,
       (SELECT coalesce(sum(b.io), 0) FROM block_holders b WHERE b.company_id = a.company_id AND b.quarter = a.quarter) AS io_blocks,
       o.io_common, t.turnover, p.io_passive, i.security_id, i.isin, i.cusip, i.sedol, i.ticker_region
FROM annual_firm_ownership a
LEFT JOIN common_ownership o ON o.company_id = a.company_id AND o.quarter = a.quarter
LEFT JOIN shareholder_turnover t ON t.company_id = a.company_id AND t.quarter = a.quarter
LEFT JOIN passive_ownership p ON p.company_id = a.company_id AND p.quarter = a.quarter
LEFT JOIN chosen i ON i.company_id = a.company_id
