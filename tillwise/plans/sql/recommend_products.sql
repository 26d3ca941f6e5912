-- Five products per known customer, each most similar to one that the customer has bought.
WITH sales AS (
  SELECT invoiceno, customerid, stockcode AS code FROM staged_lines
  WHERE quantity >= 0 AND unitprice >= 0 AND regexp_matches(stockcode, '^[0-9]')),
items AS (SELECT DISTINCT invoiceno, code FROM sales WHERE invoiceno IS NOT NULL),
n AS (SELECT code, count(*) AS baskets FROM items GROUP BY ALL),
pairs AS (
  SELECT a.code AS bought, b.code AS other, count(*) AS baskets
  FROM items a JOIN items b ON a.invoiceno = b.invoiceno AND a.code <> b.code GROUP BY ALL HAVING count(*) >= 100),
similar_codes AS (
  SELECT bought, other, pairs.baskets * pairs.baskets / (a.baskets * b.baskets) AS score
  FROM pairs JOIN n a ON a.code = bought JOIN n b ON b.code = other),
owned AS (SELECT DISTINCT customerid, code FROM sales WHERE customerid IS NOT NULL),
best AS (
  SELECT customerid, other, score, bought
  FROM owned JOIN similar_codes ON bought = code
  WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customerid = owned.customerid AND o.code = other)
  QUALIFY row_number() OVER (PARTITION BY customerid, other ORDER BY score DESC, bought) = 1)
SELECT customerid AS "CustomerID", row_number() OVER (PARTITION BY customerid ORDER BY score DESC, other) AS rank,
       other AS "StockCode", score, bought AS because_of
FROM best QUALIFY rank <= 5
