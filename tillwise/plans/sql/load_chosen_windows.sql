WITH windowed AS (
  SELECT *, 1 AS load FROM staged_lines WHERE invoicedate BETWEEN '2011-01-01 00:00:00+00' AND '2011-06-30 00:00:00+00'
  UNION ALL
  SELECT *, 2 FROM staged_lines WHERE ingested_at >= '2011-06-01 00:00:00+00' AND ingested_at < '2011-08-01 00:00:00+00'),
valid AS (SELECT * FROM windowed WHERE quantity >= 0 AND unitprice >= 0),
facts AS (
  SELECT * FROM valid v WHERE load = 1 OR NOT EXISTS (
    SELECT 1 FROM valid f WHERE f.load = 1 AND f.invoiceno IS NOT DISTINCT FROM v.invoiceno AND f.invoicedate IS NOT DISTINCT FROM v.invoicedate)),
customers AS (
  SELECT customerid, country FROM windowed WHERE customerid IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY customerid ORDER BY load DESC, ingested_at DESC NULLS LAST, invoicedate DESC NULLS LAST, country DESC NULLS LAST) = 1),
products AS (
  SELECT stockcode, description FROM windowed QUALIFY row_number() OVER (
    PARTITION BY stockcode ORDER BY load DESC, ingested_at DESC NULLS LAST, invoicedate DESC NULLS LAST, description DESC NULLS LAST) = 1)
SELECT f.invoiceno AS "InvoiceNo", f.customerid AS "CustomerID", c.country AS customer_country, f.stockcode AS "StockCode",
       p.description AS product_desc, f.invoicedate AS "InvoiceDate", CAST(f.invoicedate AS DATE) AS date,
       f.quantity AS "Quantity", f.unitprice AS "UnitPrice", f.quantity * f.unitprice AS amount
FROM facts f LEFT JOIN customers c ON c.customerid = f.customerid
LEFT JOIN products p ON p.stockcode IS NOT DISTINCT FROM f.stockcode
