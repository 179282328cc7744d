SELECT company_id, quarter, sec_country, count(*) AS nbr_firms, sum(io) AS io,
       sum(CASE WHEN inst_country = sec_country THEN io ELSE 0 END) AS io_dom,
       sum(CASE WHEN inst_country = sec_country THEN 0 ELSE io END) AS io_for,
       sum(CASE WHEN inst_country = 'US' THEN io ELSE 0 END) AS io_us,
       sum(CASE WHEN inst_country = 'US' AND inst_country IS DISTINCT FROM sec_country THEN io ELSE 0 END) AS io_for_us,
       sum(CASE WHEN inst_origin = 'North America' THEN io ELSE 0 END) AS io_na,
       sum(CASE WHEN inst_origin = 'North America' AND inst_country IS DISTINCT FROM sec_country THEN io ELSE 0 END) AS io_for_na,
       sum(CASE WHEN inst_origin = 'Europe' THEN io ELSE 0 END) AS io_eu,
       sum(CASE WHEN inst_origin = 'Europe' AND inst_country IS DISTINCT FROM sec_country THEN io ELSE 0 END) AS io_for_eu,
       sum(CASE WHEN inst_origin = 'Others' THEN io ELSE 0 END) AS io_others,
       sum(CASE WHEN inst_origin = 'Others' AND inst_country IS DISTINCT FROM sec_country THEN io ELSE 0 END) AS io_for_others,
       sum(CASE WHEN cat_institution = 1 THEN io ELSE 0 END) AS io_br,
       sum(CASE WHEN cat_institution = 2 THEN io ELSE 0 END) AS io_pb,
       sum(CASE WHEN cat_institution = 3 THEN io ELSE 0 END) AS io_hf,
       sum(CASE WHEN cat_institution = 4 THEN io ELSE 0 END) AS io_ia,
       sum(CASE WHEN cat_institution = 5 THEN io ELSE 0 END) AS io_lt
FROM adjusted_firm_holdings
GROUP BY company_id, quarter, sec_country
