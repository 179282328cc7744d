SELECT security_id, quarter, sum(io_sec) AS io_total,
       CASE WHEN sum(io_sec) > 1 THEN sum(io_sec) ELSE CAST(1 AS DOUBLE) END AS adjf
FROM holdings_panel
GROUP BY security_id, quarter
