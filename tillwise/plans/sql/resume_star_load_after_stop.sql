-- Facts stored by a load stopped and run again into an empty warehouse.
SELECT invoiceno AS InvoiceNo, customerid AS CustomerID, stockcode AS StockCode, invoicedate AS InvoiceDate,
       CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, quantity AS Quantity, unitprice AS UnitPrice, quantity * unitprice AS amount
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0 AND ingested_at >= TIMESTAMPTZ '2011-06-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2011-06-08 00:00:00+00'
