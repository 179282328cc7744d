SELECT h.institution_id, h.security_id, h.quarter, m.company_id,
       h.io_sec / a.adjf AS io, h.io_sec AS io_unadj, h.adj_holding / a.adjf AS adj_holding,
       h.dollarholding / a.adjf AS dollarholding, a.adjf,
       ie.iso_country AS inst_country, ce.iso_country AS sec_country, ie.entity_sub_type
FROM holdings_panel h
JOIN security_adjustment a ON a.security_id = h.security_id AND a.quarter = h.quarter
JOIN security_market_cap k ON k.security_id = h.security_id AND k.quarter = h.quarter AND k.own_mktcap <> 0
JOIN security_master m ON m.security_id = h.security_id
JOIN entity_master ie ON ie.entity_id = h.institution_id
JOIN entity_master ce ON ce.entity_id = m.company_id
WHERE h.io_sec IS NOT NULL
