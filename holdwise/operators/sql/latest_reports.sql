SELECT r.source, r.holder_id, r.security_id, r.quarter, r.report_date,
       CAST(year(r.report_date) * 100 + month(r.report_date) AS INTEGER) AS month, r.adj_holding
FROM report_ingest r
WHERE r.quarter BETWEEN 200001 AND 202304
  AND r.report_date = (SELECT max(x.report_date) FROM report_ingest x
                       WHERE x.source = r.source AND x.holder_id = r.holder_id AND x.quarter = r.quarter)
