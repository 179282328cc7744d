WITH held AS (
  SELECT f.institution_id, f.company_id, f.quarter, f.io, left(e.primary_sic_code, 2) AS industry
  FROM adjusted_firm_holdings f JOIN entity_master e ON e.entity_id = f.company_id
  WHERE e.primary_sic_code <> ''
), firms AS (
  SELECT company_id, quarter, industry, count(*) OVER (PARTITION BY industry, quarter) - 1 AS n_rivals
  FROM (SELECT DISTINCT company_id, quarter, industry FROM held)
), common AS (
  SELECT a.company_id, a.quarter, a.institution_id, a.io, sum(a.io * b.io) AS products
  FROM held a JOIN held b ON b.institution_id = a.institution_id AND b.quarter = a.quarter
   AND b.industry = a.industry AND b.company_id <> a.company_id
  GROUP BY ALL
)
SELECT f.company_id, f.quarter, f.industry, f.n_rivals, count(c.institution_id) AS n_common,
       coalesce(sum(c.io), 0) AS io_common,
       CASE WHEN f.n_rivals > 0 THEN coalesce(sum(c.products), 0) / f.n_rivals END AS overlap
FROM firms f LEFT JOIN common c ON c.company_id = f.company_id AND c.quarter = f.quarter
GROUP BY f.company_id, f.quarter, f.industry, f.n_rivals
