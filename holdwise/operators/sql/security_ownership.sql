SELECT a.security_id, a.quarter, a.company_id, a.sec_country, k.own_mktcap,
       last_day(make_date(a.quarter // 100, (a.quarter % 100) * 3, 1)) AS quarterdate,
       count(*) AS nbr_firms, sum(a.io) AS io,
       sum(CASE WHEN a.inst_country = a.sec_country THEN a.io ELSE 0 END) AS io_dom,
       sum(CASE WHEN a.inst_country = a.sec_country THEN 0 ELSE a.io END) AS io_for,
       sum(CASE WHEN s.isglobal = 1 THEN a.io ELSE 0 END) AS io_global,
       sum(CASE WHEN s.iscountry = 1 AND s.top_country = a.sec_country AND a.inst_country = a.sec_country
                THEN a.io ELSE 0 END) AS io_ctry
FROM adjusted_security_holdings a
JOIN investor_scope s ON s.institution_id = a.institution_id AND s.quarter = a.quarter
LEFT JOIN security_market_cap k ON k.security_id = a.security_id AND k.quarter = a.quarter
GROUP BY a.security_id, a.quarter, a.company_id, a.sec_country, k.own_mktcap
