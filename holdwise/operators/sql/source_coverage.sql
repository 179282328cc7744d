SELECT institution_id, quarter,
       CASE WHEN count(DISTINCT source) = 2 THEN 'both'
            WHEN max(source) = 'filer' THEN 'filer_only' ELSE 'fund_only' END AS coverage
FROM institution_positions
GROUP BY institution_id, quarter
