SELECT source, holder_id, security_id, report_date,
       CAST(year(report_date) * 100 + quarter(report_date) AS INTEGER) AS quarter,
       adj_holding, load_ts, CAST(n_versions AS BIGINT) AS n_versions
FROM (
  SELECT v.*,
         row_number() OVER (PARTITION BY source, holder_id, security_id, report_date
                            ORDER BY load_ts DESC, adj_holding DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY source, holder_id, security_id, report_date) AS n_versions
  FROM (
    SELECT DISTINCT * FROM (
      SELECT 'fund' AS source, fund_id AS holder_id, security_id, report_date, adj_holding, load_ts FROM fund_holdings
      UNION ALL
      SELECT 'filer' AS source, filer_id AS holder_id, security_id, report_date, adj_holding, load_ts FROM filer_holdings
    ) u
    WHERE holder_id IS NOT NULL AND security_id IS NOT NULL AND report_date IS NOT NULL
  ) v
) r
WHERE rn = 1
