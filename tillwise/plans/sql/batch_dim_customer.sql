-- One country per known customer of the whole staging table.
SELECT customerid AS CustomerID, country AS customer_country
FROM (SELECT customerid, country,
             row_number() OVER (PARTITION BY customerid
                                ORDER BY ingested_at DESC NULLS LAST, invoicedate DESC NULLS LAST, country DESC NULLS LAST) AS rn
      FROM staged_lines
      WHERE customerid IS NOT NULL) t
WHERE rn = 1
