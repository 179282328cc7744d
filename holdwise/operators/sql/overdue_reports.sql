WITH rows_seen AS (
  SELECT 'fund' AS source, fund_id AS holder_id, report_date, load_ts FROM fund_holdings
  UNION ALL SELECT 'filer', filer_id, report_date, load_ts FROM filer_holdings
), quarters AS (
  SELECT year(d) * 100 + quarter(d) AS quarter, d AS start, (d - INTERVAL 3 MONTH)::DATE AS previous,
         (d + INTERVAL 3 MONTH + INTERVAL 59 DAY)::TIMESTAMP AS deadline
  FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2023-10-01', INTERVAL 3 MONTH))::DATE AS d)
), due AS (
  SELECT * FROM quarters WHERE deadline <= (SELECT max(load_ts)::TIMESTAMP FROM rows_seen)
)
SELECT r.source, r.holder_id, d.quarter, max(r.report_date) AS last_report_date,
       (SELECT min(l.load_ts) FROM rows_seen l
        WHERE l.source = r.source AND l.holder_id = r.holder_id
          AND l.report_date >= d.start AND l.report_date < d.start + INTERVAL 3 MONTH) AS arrived_at
FROM rows_seen r
JOIN due d ON r.report_date >= d.previous AND r.report_date < d.start AND r.load_ts::TIMESTAMP < d.deadline
WHERE r.holder_id IS NOT NULL
GROUP BY r.source, r.holder_id, d.quarter, d.start, d.deadline
HAVING arrived_at IS NULL OR arrived_at::TIMESTAMP >= d.deadline
