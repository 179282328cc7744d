SELECT CAST(quarter // 100 AS INTEGER) AS year,
       CASE WHEN sum(aum) <> 0 THEN sum(iscountry * aum) / sum(aum) END AS ctryprop,
       CASE WHEN sum(aum) <> 0 THEN sum(isregion * aum) / sum(aum) END AS regionprop,
       CASE WHEN sum(aum) <> 0 THEN sum(isglobal * aum) / sum(aum) END AS globalprop
FROM investor_scope
GROUP BY quarter // 100
