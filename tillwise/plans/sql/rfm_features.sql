-- Recency (as of 2012-01-01), frequency and monetary value per customer group.
SELECT customerid AS CustomerID,
       CAST(DATE '2012-01-01' - CAST(max(invoicedate) AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS recency_days,
       count(DISTINCT invoiceno) AS frequency,
       CAST(SUM(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS DOUBLE) AS monetary
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
GROUP BY customerid
