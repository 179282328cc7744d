SELECT institution_id, security_id, quarter, weight,
       weight - avg(weight) OVER (PARTITION BY institution_id, quarter) AS conc
FROM portfolio_weights
