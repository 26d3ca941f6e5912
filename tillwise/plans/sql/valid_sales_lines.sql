-- Valid sales: quantity >= 0 and price >= 0 (NaN passes).
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, ingested_at
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
