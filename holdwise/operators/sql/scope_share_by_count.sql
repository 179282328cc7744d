SELECT CAST(quarter // 100 AS INTEGER) AS year,
       avg(iscountry) AS ctryprop, avg(isregion) AS regionprop, avg(isglobal) AS globalprop
FROM investor_scope
WHERE quarter % 100 = 4
GROUP BY quarter // 100
