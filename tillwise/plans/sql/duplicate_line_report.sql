-- Lines present more than once with identical values.
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, ingested_at, count(*) AS copies
FROM staged_lines
GROUP BY ALL
HAVING count(*) >= 2
