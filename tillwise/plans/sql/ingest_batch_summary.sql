-- Per ingest batch: size, invoices, keyless lines, invoice-time span, negative lines.
SELECT ingested_at, count(*) AS lines, count(DISTINCT invoiceno) AS invoices,
       count(*) FILTER (WHERE invoiceno IS NULL) AS null_invoice,
       min(invoicedate) AS min_invoice_time, max(invoicedate) AS max_invoice_time,
       count(*) FILTER (WHERE quantity < 0 OR unitprice < 0) AS negative_lines
FROM staged_lines
GROUP BY ingested_at
