WITH k AS (
  SELECT source, holder_id, quarter FROM latest_reports
  UNION SELECT source, holder_id, quarter FROM filled_positions
)
SELECT k.source, k.holder_id, k.quarter,
       (SELECT count(*) FROM latest_reports x WHERE x.source = k.source AND x.holder_id = k.holder_id AND x.quarter = k.quarter) AS n_reported,
       (SELECT count(*) FROM valued_positions x WHERE x.source = k.source AND x.holder_id = k.holder_id AND x.quarter = k.quarter) AS n_valued,
       (SELECT count(*) FROM clean_positions x WHERE x.source = k.source AND x.holder_id = k.holder_id AND x.quarter = k.quarter) AS n_clean,
       (SELECT count(*) FROM filled_positions x WHERE x.source = k.source AND x.holder_id = k.holder_id AND x.quarter = k.quarter AND x.filled = 1) AS n_carried,
       (SELECT count(*) FROM filled_positions x WHERE x.source = k.source AND x.holder_id = k.holder_id AND x.quarter = k.quarter) AS n_kept
FROM k
