WITH iq AS (
  SELECT DISTINCT institution_id, quarter, (quarter // 100) * 4 + quarter % 100 - 1 AS t FROM holdings_panel
), runs AS (
  SELECT iq.*, t - row_number() OVER (PARTITION BY institution_id ORDER BY t) AS run_id FROM iq
)
SELECT institution_id, quarter,
       CAST(row_number() OVER (PARTITION BY institution_id, run_id ORDER BY t) AS BIGINT) AS consecutive_count
FROM runs
