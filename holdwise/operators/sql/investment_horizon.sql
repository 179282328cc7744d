WITH pos AS (
  SELECT institution_id, security_id, quarter, (quarter // 100) * 4 + quarter % 100 - 1 AS t FROM holdings_panel
), runs AS (
  SELECT pos.*, t - row_number() OVER (PARTITION BY institution_id, security_id ORDER BY t) AS run_id FROM pos
)
SELECT institution_id, security_id, quarter,
       CAST(row_number() OVER (PARTITION BY institution_id, security_id, run_id ORDER BY t) AS BIGINT) AS horizon
FROM runs
