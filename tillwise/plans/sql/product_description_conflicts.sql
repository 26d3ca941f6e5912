-- Stock codes with several description texts, before and after folding.
SELECT stockcode AS StockCode, count(DISTINCT description) AS variants,
       count(DISTINCT upper(trim(regexp_replace(description, '[\s\p{Z}\x{85}]+', ' ', 'g')))) AS variants_folded,
       count(*) AS lines
FROM staged_lines
WHERE stockcode IS NOT NULL AND description IS NOT NULL
GROUP BY stockcode
HAVING count(DISTINCT description) >= 2
