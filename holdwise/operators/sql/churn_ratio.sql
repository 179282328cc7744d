SELECT institution_id, quarter,
       CASE WHEN r > 2 THEN CAST(2 AS DOUBLE) ELSE r END AS cr,
       CASE WHEN b < s THEN b ELSE s END AS cr_adj
FROM (
  SELECT institution_id, quarter,
         CASE WHEN sum(aum) <> 0 THEN sum(trade) / sum(aum) END AS r,
         CASE WHEN sum(aum) <> 0 THEN sum(trade_buy) / sum(aum) END AS b,
         CASE WHEN sum(aum) <> 0 THEN sum(trade_sell) / sum(aum) END AS s
  FROM position_trades
  GROUP BY institution_id, quarter
) x
