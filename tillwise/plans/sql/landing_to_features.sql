WITH landed AS (
  SELECT line FROM landing_lines WHERE line_no <> 1 AND line <> ''),
fields AS (
  SELECT regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM landed),
cells AS (
  SELECT list_transform(f, lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f FROM fields),
parsed AS (
  SELECT f[1] AS invoiceno,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
              THEN try_cast(replace(f[5], 'T', ' ') || CASE length(f[5]) WHEN 10 THEN ' 00:00:00' WHEN 16 THEN ':00' ELSE '' END || '+00' AS TIMESTAMPTZ) END AS invoicedate,
         try_cast(f[6] AS DOUBLE) AS unitprice,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN try_cast(f[7] AS BIGINT) END AS customerid
  FROM cells WHERE f[1] IS NOT NULL),
staged AS (
  SELECT invoiceno, quantity, invoicedate, unitprice, customerid FROM staged_lines
  UNION ALL
  SELECT * FROM parsed p WHERE NOT EXISTS (SELECT 1 FROM staged_lines s WHERE s.invoiceno = p.invoiceno))
SELECT customerid AS "CustomerID", date_diff('day', CAST(max(invoicedate) AS DATE), DATE '2012-02-01') AS recency_days,
       count(DISTINCT invoiceno) AS frequency, CAST(sum(CAST(CASE WHEN isnan(unitprice) THEN 0 ELSE quantity * unitprice END AS DECIMAL(38, 6))) AS DOUBLE) AS monetary
FROM staged WHERE quantity >= 0 AND unitprice >= 0 GROUP BY customerid
