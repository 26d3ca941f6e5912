-- Invoices appended by two or more ingest batches (NULL stamp is a batch).
SELECT invoiceno, count(DISTINCT coalesce(CAST(ingested_at AS VARCHAR), '<null>')) AS batches,
       min(ingested_at) AS first_batch, max(ingested_at) AS last_batch, count(*) AS lines
FROM staged_lines
WHERE invoiceno IS NOT NULL
GROUP BY invoiceno
HAVING count(DISTINCT coalesce(CAST(ingested_at AS VARCHAR), '<null>')) >= 2
