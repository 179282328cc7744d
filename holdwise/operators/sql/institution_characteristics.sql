SELECT a.institution_id, a.quarter, a.aum,
       b.homebias, b.homebias_norm, b.homebias_float, b.homebias_floatnorm,
       s.activeshare, c.cr, c.cr_adj, c.cr_ma, c.cr_adj_ma, n.n, n.n_dom, n.n_for, h.hhi, g.isglobal
FROM aum_by_destination a
LEFT JOIN home_bias b ON b.institution_id = a.institution_id AND b.quarter = a.quarter
LEFT JOIN active_share s ON s.institution_id = a.institution_id AND s.quarter = a.quarter
LEFT JOIN churn_moving_average c ON c.institution_id = a.institution_id AND c.quarter = a.quarter
LEFT JOIN security_counts n ON n.institution_id = a.institution_id AND n.quarter = a.quarter
LEFT JOIN portfolio_hhi h ON h.institution_id = a.institution_id AND h.quarter = a.quarter
LEFT JOIN investor_scope g ON g.institution_id = a.institution_id AND g.quarter = a.quarter
