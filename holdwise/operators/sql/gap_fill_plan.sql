WITH keys AS (
  SELECT DISTINCT source, holder_id, quarter, (quarter // 100) * 4 + quarter % 100 - 1 AS t FROM latest_reports
), cal AS (
  SELECT DISTINCT quarter, (quarter // 100) * 4 + quarter % 100 - 1 AS t FROM latest_reports WHERE source = 'filer'
), spans AS (
  SELECT source, holder_id, min(t) AS first_t,
         CASE WHEN max(t) >= 2023 * 4 + 3 - 3 THEN 2023 * 4 + 3 ELSE max(t) END AS end_t
  FROM keys GROUP BY source, holder_id
), grid AS (
  SELECT s.source, s.holder_id, c.quarter, c.t
  FROM spans s JOIN cal c ON c.t BETWEEN s.first_t AND s.end_t
), matched AS (
  SELECT g.source, g.holder_id, g.quarter, g.t, max(k.t) AS last_t
  FROM grid g JOIN keys k ON k.source = g.source AND k.holder_id = g.holder_id AND k.t <= g.t
  GROUP BY g.source, g.holder_id, g.quarter, g.t
)
SELECT source, holder_id, quarter,
       CAST(CASE WHEN last_t = t THEN 1 ELSE 0 END AS INTEGER) AS has_report,
       CAST((last_t // 4) * 100 + last_t % 4 + 1 AS INTEGER) AS last_qtr,
       CAST(t - last_t AS INTEGER) AS dif_quarters,
       CAST(CASE WHEN last_t <> t AND t - last_t <= 7 THEN 1 ELSE 0 END AS INTEGER) AS fill
FROM matched
