SELECT security_id, quarter, count(DISTINCT source || '|' || holder_id) AS n_holders, count(*) AS n_rows
FROM report_ingest
GROUP BY security_id, quarter
