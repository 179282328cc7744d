SELECT institution_id, quarter, sum(weight * weight) AS hhi FROM portfolio_weights GROUP BY institution_id, quarter
