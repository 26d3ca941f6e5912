-- Revenue per sale day.
SELECT CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, CAST(SUM(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS DOUBLE) AS revenue
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
GROUP BY 1
