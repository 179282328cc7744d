WITH caps AS (
  SELECT company_id, quarter, mktcap_usd FROM firm_market_cap WHERE month % 100 = quarter % 100 * 3
), held AS (
  SELECT f.quarter, t.isem, f.sec_country, f.inst_country, f.cat_institution, f.company_id, f.institution_id, f.io * c.mktcap_usd AS value
  FROM adjusted_firm_holdings f JOIN country_tiers t ON t.iso = f.sec_country
  JOIN caps c ON c.company_id = f.company_id AND c.quarter = f.quarter
), market AS (
  SELECT c.quarter, t.isem, t.iso, c.mktcap_usd FROM caps c
  JOIN entity_master e ON e.entity_id = c.company_id JOIN country_tiers t ON t.iso = e.iso_country
), cells AS (
  SELECT quarter, isem, sec_country, inst_country, cat_institution, count(DISTINCT company_id) AS n_companies,
         count(DISTINCT institution_id) AS n_institutions, sum(value) AS value,
         grouping(inst_country) AS all_countries, grouping(cat_institution) AS all_categories
  FROM held
  GROUP BY GROUPING SETS (
    (quarter, isem, sec_country, inst_country, cat_institution), (quarter, isem, sec_country, inst_country),
    (quarter, isem, sec_country, cat_institution), (quarter, isem, sec_country),
    (quarter, isem, inst_country, cat_institution), (quarter, isem, inst_country), (quarter, isem, cat_institution), (quarter, isem),
    (quarter, inst_country, cat_institution), (quarter, inst_country), (quarter, cat_institution), (quarter)
  )
)
SELECT c.quarter, c.isem, c.sec_country, c.inst_country, c.cat_institution, c.n_companies, c.n_institutions, c.value,
       sum(m.mktcap_usd) AS market_value, c.value / sum(m.mktcap_usd) AS io
FROM cells c JOIN market m ON m.quarter = c.quarter AND (c.isem IS NULL OR m.isem = c.isem) AND (c.sec_country IS NULL OR m.iso = c.sec_country)
WHERE (c.inst_country IS NOT NULL OR c.all_countries = 1) AND (c.cat_institution IS NOT NULL OR c.all_categories = 1)
GROUP BY c.quarter, c.isem, c.sec_country, c.inst_country, c.cat_institution, c.n_companies, c.n_institutions, c.value
