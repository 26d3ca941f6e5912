-- Periods with one country per customer, and the valid sales dated in each.
WITH named AS (
  SELECT customerid, invoicedate, ingested_at,
         upper(regexp_replace(country, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS country
  FROM staged_lines WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL),
seen AS (
  SELECT customerid, invoicedate, country FROM named WHERE country <> ''
  QUALIFY row_number() OVER (PARTITION BY customerid, invoicedate ORDER BY ingested_at DESC NULLS LAST, country DESC) = 1),
starts AS (
  SELECT * FROM seen
  QUALIFY lag(country) OVER (PARTITION BY customerid ORDER BY invoicedate) IS DISTINCT FROM country),
periods AS (
  SELECT customerid, country, invoicedate AS valid_from, lead(invoicedate) OVER (PARTITION BY customerid ORDER BY invoicedate) AS valid_to
  FROM starts)
SELECT p.customerid AS "CustomerID", valid_from, valid_to, p.country AS customer_country, count(l.customerid) AS lines,
       CAST(coalesce(sum(CASE WHEN l.customerid IS NOT NULL THEN coalesce(TRY_CAST(l.quantity * l.unitprice AS DECIMAL(28,6)), 0) END), 0) AS DOUBLE) AS revenue
FROM periods p LEFT JOIN staged_lines l
  ON l.customerid = p.customerid AND l.quantity >= 0 AND l.unitprice >= 0
 AND l.invoicedate >= valid_from AND (valid_to IS NULL OR l.invoicedate < valid_to)
GROUP BY ALL
