-- Stored customer dimension upserted with one ingestion week's customers.
WITH cur AS (
    SELECT CustomerID, customer_country
    FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY loaded_at DESC, customer_country DESC) AS rn
          FROM customer_dim) t
    WHERE rn = 1
), upd AS (
SELECT customerid AS CustomerID, country AS customer_country
FROM (SELECT customerid, country,
             row_number() OVER (PARTITION BY customerid
                                ORDER BY ingested_at DESC NULLS LAST, invoicedate DESC NULLS LAST, country DESC NULLS LAST) AS rn
      FROM staged_lines
      WHERE customerid IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2011-11-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2011-11-08 00:00:00+00') t
WHERE rn = 1
)
SELECT * FROM upd
UNION ALL
SELECT * FROM cur WHERE CustomerID NOT IN (SELECT CustomerID FROM upd)
