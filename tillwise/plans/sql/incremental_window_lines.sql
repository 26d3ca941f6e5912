-- Half-open ingestion-time window.
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, ingested_at
FROM staged_lines
WHERE ingested_at >= TIMESTAMPTZ '2011-11-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2011-11-08 00:00:00+00'
