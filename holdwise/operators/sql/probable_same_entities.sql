WITH words AS (
  SELECT DISTINCT company_id, list_filter(
           regexp_split_to_array(regexp_replace(lower(company_name), '[^\p{L}\p{M}\p{Nd}\s\p{Z}]', '', 'g'), '[\s\p{Z}]+'),
           lambda w: w <> '' AND w NOT IN ('inc', 'corp', 'plc', 'ag', 'sa', 'se', 'nv', 'ltd', 'limited', 'co', 'ab', 'asa', 'spa', 'tbk', 'berhad')
         ) AS parts
  FROM security_master WHERE company_id IS NOT NULL AND company_name IS NOT NULL
), firms AS (
  SELECT company_id, array_to_string(parts, ' ') AS plain FROM words WHERE len(parts) > 0
), pairs AS (
  SELECT a.company_id, b.company_id AS other_id, a.plain, b.plain AS other_plain
  FROM firms a JOIN firms b ON a.company_id < b.company_id
   AND abs(length(a.plain) - length(b.plain)) * 10 <= greatest(length(a.plain), length(b.plain))
), letters AS (
  -- levenshtein() counts bytes, so each character beyond ASCII is mapped to a byte that no name has.
  SELECT string_agg(letter, '') AS rare FROM (SELECT DISTINCT unnest(regexp_extract_all(plain, '[^\x00-\x7F]')) AS letter FROM firms)
), near AS (
  SELECT company_id, other_id, greatest(length(plain), length(other_plain)) AS longest,
         levenshtein(translate(plain, rare, bytes), translate(other_plain, rare, bytes)) AS distance
  FROM pairs, (SELECT coalesce(rare, '') AS rare, left('ABCDEFGHIJKLMNOPQRSTUVWXYZ!"#$%&()*+,-./:;<=>?@[]^_{|}~', length(coalesce(rare, ''))) AS bytes FROM letters)
), growth AS (
  SELECT company_id, month, mktcap_usd / lag(mktcap_usd) OVER own AS growth
  FROM firm_market_cap
  WINDOW own AS (PARTITION BY company_id ORDER BY month)
  QUALIFY lag(month) OVER own = CASE WHEN month % 100 = 1 THEN month - 89 ELSE month - 1 END
)
SELECT n.company_id, n.other_id, CAST(n.distance AS INTEGER) AS distance, count(a.growth) AS n_months,
       CASE WHEN count(a.growth) >= 12 AND min(a.growth) < max(a.growth) AND min(b.growth) < max(b.growth)
            THEN corr(a.growth, b.growth) END AS growth_corr
FROM near n
LEFT JOIN (growth a JOIN growth b ON b.month = a.month) ON a.company_id = n.company_id AND b.company_id = n.other_id
WHERE n.distance * 10 <= n.longest
GROUP BY ALL
