SELECT m.company_id, h.quarter, sum(h.io_firm) AS io_total,
       CASE WHEN sum(h.io_firm) > 1 THEN sum(h.io_firm) ELSE CAST(1 AS DOUBLE) END AS adjf
FROM holdings_panel h JOIN security_master m ON m.security_id = h.security_id
GROUP BY m.company_id, h.quarter
