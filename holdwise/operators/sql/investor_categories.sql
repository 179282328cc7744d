-- Investor category of each entity sub-type (1 broker, 2 private banking,
-- 3 hedge fund, 4 investment advisor, 5 long-term, 6 government, 7 other).
SELECT * FROM (VALUES
  ('MM', 1), ('BM', 1), ('IB', 1), ('ST', 1), ('BR', 1),
  ('CP', 2), ('CU', 2), ('VC', 2), ('PB', 2), ('FY', 2),
  ('FH', 3), ('FF', 3), ('FU', 3), ('AR', 3), ('HF', 3), ('FS', 3),
  ('IA', 4), ('IC', 4), ('RE', 4), ('PP', 4), ('SB', 4), ('MF', 4), ('ML', 4),
  ('FO', 5), ('SV', 5), ('IN', 5), ('PF', 5),
  ('GV', 6),
  ('', 7)
) AS c(code, cat)
