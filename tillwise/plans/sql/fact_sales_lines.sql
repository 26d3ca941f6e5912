-- Fact rows of the valid staging lines.
SELECT invoiceno AS InvoiceNo, customerid AS CustomerID, stockcode AS StockCode, invoicedate AS InvoiceDate,
       CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, quantity AS Quantity, unitprice AS UnitPrice, quantity * unitprice AS amount
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
