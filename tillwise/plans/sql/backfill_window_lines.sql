-- Closed invoice-time window; the bare end date is midnight.
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, ingested_at
FROM staged_lines
WHERE invoicedate >= TIMESTAMPTZ '2011-03-01 00:00:00+00' AND invoicedate <= TIMESTAMPTZ '2011-03-31 00:00:00+00'
