-- Revenue and lines per month key.
SELECT (year(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE)) * 100 + month(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE))) AS yyyymm, CAST(SUM(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS DOUBLE) AS revenue, count(*) AS lines
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
GROUP BY 1
