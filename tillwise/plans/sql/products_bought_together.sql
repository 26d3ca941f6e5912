WITH items AS (
  SELECT DISTINCT invoiceno, stockcode FROM staged_lines
  WHERE quantity >= 0 AND unitprice >= 0 AND invoiceno IS NOT NULL AND stockcode IS NOT NULL),
n AS (SELECT stockcode, count(*) AS baskets FROM items GROUP BY ALL),
total AS (SELECT count(DISTINCT invoiceno) AS baskets FROM items),
pairs AS (
  SELECT a.stockcode AS code_a, b.stockcode AS code_b, count(*) AS baskets
  FROM items a JOIN items b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode GROUP BY ALL HAVING count(*) >= 100)
SELECT code_a, code_b, pairs.baskets, pairs.baskets / total.baskets AS support, pairs.baskets / a.baskets AS confidence_ab,
       pairs.baskets / b.baskets AS confidence_ba, pairs.baskets / a.baskets / (b.baskets / total.baskets) AS lift
FROM pairs JOIN n a ON a.stockcode = code_a JOIN n b ON b.stockcode = code_b, total
