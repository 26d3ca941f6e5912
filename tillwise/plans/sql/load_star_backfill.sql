-- Facts stored by the 2010-2011 backfill into an empty warehouse.
SELECT invoiceno AS InvoiceNo, customerid AS CustomerID, stockcode AS StockCode, invoicedate AS InvoiceDate,
       CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, quantity AS Quantity, unitprice AS UnitPrice, quantity * unitprice AS amount
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0 AND invoicedate >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND invoicedate <= TIMESTAMPTZ '2011-12-31 00:00:00+00'
