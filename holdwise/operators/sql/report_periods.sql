SELECT report_date,
       CAST(year(report_date) AS INTEGER) AS year,
       CAST(year(report_date) * 100 + month(report_date) AS INTEGER) AS month,
       CAST(year(report_date) * 100 + quarter(report_date) AS INTEGER) AS quarter,
       CAST(CASE WHEN month(report_date) IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS INTEGER) AS eoq,
       last_day(make_date(year(report_date), quarter(report_date) * 3, 1)) AS quarterdate,
       last_day(make_date(year(report_date), quarter(report_date) * 3, 1)) + 1 AS rquarter,
       CAST(CASE WHEN quarter(report_date) = 1 THEN (year(report_date) - 1) * 100 + 4
                 ELSE year(report_date) * 100 + quarter(report_date) - 1 END AS INTEGER) AS prev_quarter,
       CAST(CASE WHEN quarter(report_date) = 4 THEN (year(report_date) + 1) * 100 + 1
                 ELSE year(report_date) * 100 + quarter(report_date) + 1 END AS INTEGER) AS next_quarter,
       CAST(CASE WHEN quarter(report_date) = 4 THEN year(report_date) * 100 + 1
                 ELSE (year(report_date) - 1) * 100 + quarter(report_date) + 1 END AS INTEGER) AS quarter_minus_3
FROM (SELECT report_date FROM fund_holdings UNION SELECT report_date FROM filer_holdings) d
WHERE report_date IS NOT NULL
