WITH present AS (
  SELECT DISTINCT institution_id, quarter FROM holdings_panel
), spans AS (
  SELECT n.institution_id, n.quarter, b.quarter AS previous
  FROM present n JOIN present b ON b.institution_id = n.institution_id
   AND b.quarter = CASE WHEN n.quarter % 100 = 1 THEN n.quarter - 97 ELSE n.quarter - 1 END
), pairs AS (
  SELECT DISTINCT s.*, p.security_id
  FROM spans s JOIN holdings_panel p ON p.institution_id = s.institution_id AND p.quarter IN (s.quarter, s.previous)
), moves AS (
  SELECT x.security_id, x.quarter, n.quarter IS NOT NULL AS is_held, b.quarter IS NOT NULL AS was_held,
         coalesce(n.adj_holding, 0) AS shares, coalesce(b.adj_holding, 0) AS shares_before
  FROM pairs x
  JOIN security_market_cap c ON c.security_id = x.security_id AND c.quarter = x.quarter AND c.own_mktcap > 0
  JOIN security_market_cap d ON d.security_id = x.security_id AND d.quarter = x.previous AND d.own_mktcap > 0
  LEFT JOIN holdings_panel n ON n.institution_id = x.institution_id AND n.security_id = x.security_id AND n.quarter = x.quarter
  LEFT JOIN holdings_panel b ON b.institution_id = x.institution_id AND b.security_id = x.security_id AND b.quarter = x.previous
), changes AS (
  SELECT *, CASE WHEN abs(shares - shares_before) < 1e-9 * greatest(abs(shares), abs(shares_before)) THEN 0
                 ELSE shares - shares_before END AS change
  FROM moves
)
SELECT security_id, quarter,
       count(*) FILTER (NOT was_held) AS n_entered, count(*) FILTER (NOT is_held) AS n_left,
       count(*) FILTER (is_held AND was_held AND change > 0) AS n_raised,
       count(*) FILTER (is_held AND was_held AND change < 0) AS n_cut,
       count(*) FILTER (is_held AND was_held AND change = 0) AS n_kept,
       coalesce(sum(change) FILTER (change > 0), 0) AS shares_bought,
       coalesce(-sum(change) FILTER (change < 0), 0) AS shares_sold
FROM changes GROUP BY security_id, quarter
