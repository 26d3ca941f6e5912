SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, ingested_at
FROM (SELECT *, min(ingested_at) OVER (PARTITION BY invoiceno) AS first_batch FROM staged_lines)
WHERE invoiceno IS NULL OR ingested_at IS NULL OR ingested_at = first_batch
