-- Valid lines ingested before 2012 whose invoice and time no requested load took.
WITH requested AS (
  SELECT coalesce(lower(mode), 'incremental') AS mode, requested_at, start_arg IS NULL OR end_arg IS NULL AS whole,
         CAST(start_arg AS TIMESTAMPTZ) AS first, CAST(end_arg AS TIMESTAMPTZ) AS last
  FROM load_runs WHERE requested_at < TIMESTAMPTZ '2012-01-01 00:00:00+00'),
sales AS (
  SELECT * FROM staged_lines WHERE quantity >= 0 AND unitprice >= 0 AND ingested_at < TIMESTAMPTZ '2012-01-01 00:00:00+00'),
groups AS (SELECT DISTINCT invoiceno, invoicedate, ingested_at FROM sales),
taken AS (
  SELECT DISTINCT invoiceno, invoicedate FROM groups JOIN requested
    ON ingested_at < requested_at
   AND (whole OR (mode = 'backfill' AND invoicedate BETWEEN first AND last)
              OR (mode = 'incremental' AND ingested_at >= first AND ingested_at < last)))
SELECT s.invoiceno AS "InvoiceNo", customerid AS "CustomerID", stockcode AS "StockCode", s.invoicedate AS "InvoiceDate",
       CAST(s.invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, quantity AS "Quantity", unitprice AS "UnitPrice", quantity * unitprice AS amount
FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.invoiceno IS NOT DISTINCT FROM s.invoiceno AND t.invoicedate IS NOT DISTINCT FROM s.invoicedate)
