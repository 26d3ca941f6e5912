-- Customers naming two or more countries, with the latest one.
WITH l AS (SELECT * FROM staged_lines WHERE customerid IS NOT NULL AND country IS NOT NULL),
latest AS (
    SELECT customerid, country
    FROM (SELECT customerid, country, row_number() OVER (PARTITION BY customerid
              ORDER BY ingested_at DESC NULLS LAST, invoicedate DESC NULLS LAST, country DESC) AS rn FROM l) t
    WHERE rn = 1
)
SELECT c.customerid AS CustomerID, c.countries, latest.country AS latest_country
FROM (SELECT customerid, list_sort(list(DISTINCT country)) AS countries FROM l GROUP BY customerid) c
JOIN latest ON c.customerid = latest.customerid
WHERE len(c.countries) >= 2
