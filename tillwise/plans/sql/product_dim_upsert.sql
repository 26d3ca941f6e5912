-- Stored product dimension upserted with one ingestion week's products (NULL code matched NULL-safely).
WITH cur AS (
    SELECT StockCode, product_desc
    FROM (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY loaded_at DESC, product_desc DESC) AS rn
          FROM product_dim) t
    WHERE rn = 1
), upd AS (
SELECT stockcode AS StockCode, description AS product_desc
FROM (SELECT stockcode, description,
             row_number() OVER (PARTITION BY stockcode
                                ORDER BY ingested_at DESC NULLS LAST, invoicedate DESC NULLS LAST, description DESC NULLS LAST) AS rn
      FROM staged_lines WHERE true AND ingested_at >= TIMESTAMPTZ '2011-11-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2011-11-08 00:00:00+00') t
WHERE rn = 1
)
SELECT * FROM upd
UNION ALL
SELECT * FROM cur c WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.StockCode IS NOT DISTINCT FROM c.StockCode)
