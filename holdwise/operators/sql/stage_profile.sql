SELECT 'latest_reports' AS stage, count(*) AS n_rows, count(DISTINCT security_id) AS n_securities,
       count(DISTINCT holder_id) AS n_holders, 'null_or_zero_holding' AS flag,
       count(*) FILTER (WHERE adj_holding IS NULL OR adj_holding = 0) AS n_flagged
FROM latest_reports
UNION ALL
SELECT 'valued_positions', count(*), count(DISTINCT security_id), count(DISTINCT holder_id), 'no_share_count',
       count(*) FILTER (WHERE adj_holding IS NOT NULL AND io_sec IS NULL) FROM valued_positions
UNION ALL
SELECT 'clean_positions', count(*), count(DISTINCT security_id), count(DISTINCT holder_id), 'value_missing',
       count(*) FILTER (WHERE dollarholding IS NULL) FROM clean_positions
UNION ALL
SELECT 'gap_fill_plan', count(*), CAST(0 AS BIGINT), count(DISTINCT holder_id), 'fillable_gap',
       count(*) FILTER (WHERE fill = 1) FROM gap_fill_plan
UNION ALL
SELECT 'filled_positions', count(*), count(DISTINCT security_id), count(DISTINCT holder_id), 'filled_row',
       count(*) FILTER (WHERE filled = 1) FROM filled_positions
UNION ALL
SELECT 'institution_positions', count(*), count(DISTINCT security_id), count(DISTINCT institution_id), 'fund_row',
       count(*) FILTER (WHERE source = 'fund') FROM institution_positions
UNION ALL
SELECT 'holdings_panel', count(*), count(DISTINCT security_id), count(DISTINCT institution_id), 'stake_above_shares',
       count(*) FILTER (WHERE io_sec > 1) FROM holdings_panel
UNION ALL
SELECT 'adjusted_security_holdings', count(*), count(DISTINCT security_id), count(DISTINCT institution_id), 'capped_stake',
       count(*) FILTER (WHERE adjf > 1) FROM adjusted_security_holdings
