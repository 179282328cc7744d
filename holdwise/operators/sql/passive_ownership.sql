WITH held AS (
  SELECT m.company_id, p.quarter, p.holder_id, p.io_firm,
         p.holder_id IN (SELECT fund_id FROM fund_registry WHERE style = 'Index' OR etf_type = 'Passive') AS passive
  FROM filled_positions p JOIN security_master m ON m.security_id = p.security_id
  WHERE p.source = 'fund' AND p.io_firm IS NOT NULL AND p.holder_id IN (SELECT fund_id FROM fund_registry)
)
SELECT company_id, quarter,
       count(DISTINCT holder_id) FILTER (passive) AS n_passive, count(DISTINCT holder_id) FILTER (NOT passive) AS n_active,
       coalesce(sum(io_firm) FILTER (passive), 0) / greatest(sum(io_firm), 1) AS io_passive,
       coalesce(sum(io_firm) FILTER (NOT passive), 0) / greatest(sum(io_firm), 1) AS io_active
FROM held GROUP BY company_id, quarter
