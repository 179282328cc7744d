SELECT f.institution_id, f.company_id, f.quarter, f.io_firm / a.adjf AS io, f.io_firm AS io_unadj,
       f.dollarholding / a.adjf AS dollarholding, a.adjf, f.inst_country, f.sec_country, f.entity_sub_type,
       f.cat_institution, f.inst_origin
FROM firm_holdings f JOIN firm_adjustment a ON a.company_id = f.company_id AND a.quarter = f.quarter
