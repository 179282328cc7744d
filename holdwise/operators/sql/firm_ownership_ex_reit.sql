SELECT o.*, last_day(make_date(o.quarter // 100, (o.quarter % 100) * 3, 1)) + 1 AS rquarter
FROM firm_ownership_with_cap o
WHERE NOT EXISTS (SELECT 1 FROM entity_master e WHERE e.entity_id = o.company_id AND e.primary_sic_code = '6798')
