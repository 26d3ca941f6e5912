-- Fact rows with NULLs replaced by type defaults.
SELECT coalesce(invoiceno, '') AS InvoiceNo, coalesce(customerid, 0) AS CustomerID, coalesce(stockcode, '') AS StockCode,
       coalesce(invoicedate, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS InvoiceDate,
       coalesce(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE), DATE '1970-01-01') AS date, coalesce(quantity, 0) AS Quantity,
       coalesce(unitprice, 0) AS UnitPrice, coalesce(quantity * unitprice, 0) AS amount
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
