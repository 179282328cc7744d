SELECT b.company_id, b.quarter, b.parent_id, p.entity_proper_name AS parent_name, b.n_institutions, b.io
FROM (
  SELECT f.company_id, f.quarter, coalesce(e.ultimate_parent_id, f.institution_id) AS parent_id,
         count(*) AS n_institutions, sum(f.io) AS io
  FROM adjusted_firm_holdings f LEFT JOIN entity_master e ON e.entity_id = f.institution_id
  GROUP BY ALL HAVING sum(f.io) >= 0.05
) b
LEFT JOIN entity_master p ON p.entity_id = b.parent_id
