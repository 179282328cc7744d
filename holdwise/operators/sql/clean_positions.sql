SELECT * FROM valued_positions
WHERE (source = 'filer' AND NOT coalesce(dollarholding > sec_mv, false))
   OR (source = 'fund' AND dollarholding IS NOT NULL AND sec_mv IS NOT NULL AND dollarholding <= sec_mv)
