WITH traders AS (
  SELECT institution_id, quarter, cr_ma, round(cr_ma, 9) AS level FROM churn_moving_average WHERE cr_ma IS NOT NULL
), thirds AS (
  SELECT a.institution_id, a.quarter, a.cr_ma,
         3 * count(*) FILTER (b.level < a.level) < count(*) AS low, 3 * count(*) FILTER (b.level > a.level) < count(*) AS high
  FROM traders a JOIN traders b ON b.quarter = a.quarter GROUP BY a.institution_id, a.quarter, a.cr_ma
)
SELECT f.company_id, f.quarter, sum(f.io) AS io,
       sum(f.io * t.cr_ma) FILTER (f.io > 0) / sum(f.io) FILTER (f.io > 0 AND t.cr_ma IS NOT NULL) AS turnover,
       coalesce(sum(f.io) FILTER (t.low AND NOT t.high), 0) AS io_long, coalesce(sum(f.io) FILTER (t.high AND NOT t.low), 0) AS io_short
FROM adjusted_firm_holdings f LEFT JOIN thirds t ON t.institution_id = f.institution_id AND t.quarter = f.quarter
GROUP BY f.company_id, f.quarter
