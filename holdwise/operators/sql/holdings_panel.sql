SELECT p.institution_id, p.security_id, p.quarter, max(p.adj_price) AS adj_price,
       max(p.adj_holding) AS adj_holding, max(p.io_sec) AS io_sec, max(p.io_firm) AS io_firm,
       max(p.dollarholding) AS dollarholding
FROM institution_positions p
JOIN source_coverage c ON c.institution_id = p.institution_id AND c.quarter = p.quarter
LEFT JOIN sec_coverage s ON s.security_id = p.security_id
WHERE p.source = 'filer' OR c.coverage = 'fund_only'
   OR (c.coverage = 'both' AND s.iso_country IS NOT NULL AND s.iso_country <> 'US')
GROUP BY p.institution_id, p.security_id, p.quarter
