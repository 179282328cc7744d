WITH held AS (
  SELECT institution_id, quarter, security_id,
         dollarholding / sum(dollarholding) OVER (PARTITION BY institution_id, quarter) AS weight
  FROM holdings_panel WHERE dollarholding > 0
), pairs AS (
  SELECT a.institution_id, a.quarter, b.institution_id AS peer_id, sum(least(a.weight, b.weight)) AS overlap, count(*) AS n_common
  FROM held a JOIN held b ON b.quarter = a.quarter AND b.security_id = a.security_id AND b.institution_id <> a.institution_id
  GROUP BY ALL
)
SELECT institution_id, quarter,
       row_number() OVER (PARTITION BY institution_id, quarter ORDER BY round(overlap, 9) DESC, peer_id) AS place,
       peer_id, overlap, n_common
FROM pairs QUALIFY place <= 10
