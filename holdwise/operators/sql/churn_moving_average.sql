SELECT institution_id, quarter, cr, cr_adj,
       avg(cr) OVER (PARTITION BY institution_id ORDER BY quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS cr_ma,
       avg(cr_adj) OVER (PARTITION BY institution_id ORDER BY quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS cr_adj_ma
FROM churn_ratio
