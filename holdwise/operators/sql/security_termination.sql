SELECT security_id, max(price_date) AS termination_date,
       CAST(year(max(price_date)) * 100 + quarter(max(price_date)) AS INTEGER) AS maxofqtr
FROM security_prices
GROUP BY security_id
