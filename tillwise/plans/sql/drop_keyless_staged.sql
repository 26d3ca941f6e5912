-- Staging lines that carry an invoice number.
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, ingested_at
FROM staged_lines
WHERE invoiceno IS NOT NULL
