SELECT c.*, l.max_consecutive, d.entity_proper_name, d.iso_country, d.entity_type, d.entity_sub_type
FROM institution_characteristics c
JOIN longest_streak l ON l.institution_id = c.institution_id
JOIN entity_directory d ON d.entity_id = c.institution_id
WHERE c.activeshare IS NOT NULL AND c.n_dom > 5 AND c.n_for > 5 AND c.aum > 10 AND c.hhi < 0.2
  AND l.max_consecutive >= 2
