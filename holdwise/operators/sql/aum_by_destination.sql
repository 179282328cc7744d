SELECT institution_id, quarter, inst_origin, sum(dollarholding) AS aum,
       sum(CASE WHEN is_dom = 1 THEN dollarholding ELSE 0 END) AS aum_dom,
       sum(CASE WHEN is_dom = 0 THEN dollarholding ELSE 0 END) AS aum_for,
       sum(CASE WHEN is_dm = 1 THEN dollarholding ELSE 0 END) AS aum_dm,
       sum(CASE WHEN is_em = 1 THEN dollarholding ELSE 0 END) AS aum_em,
       sum(CASE WHEN is_fm = 1 THEN dollarholding ELSE 0 END) AS aum_fm
FROM tag_geography
GROUP BY institution_id, quarter, inst_origin
