SELECT f.fund_id, f.institution_id, f.fund_type, f.style, f.fund_family, f.etf_type, f.active_flag,
       fe.entity_proper_name AS fund_name,
       CASE WHEN me.ultimate_parent_id IS NOT NULL THEN me.entity_proper_name END AS manager_name,
       CASE WHEN me.ultimate_parent_id IS NOT NULL THEN me.iso_country END AS manager_country,
       me.ultimate_parent_id,
       pe.entity_proper_name AS parent_name
FROM fund_registry f
LEFT JOIN entity_master fe ON fe.entity_id = f.fund_id
LEFT JOIN entity_master me ON me.entity_id = f.institution_id
LEFT JOIN entity_master pe ON pe.entity_id = me.ultimate_parent_id
