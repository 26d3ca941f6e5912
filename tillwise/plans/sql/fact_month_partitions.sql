-- Per month partition of the fact table: rows, amount and date span.
SELECT (year(date) * 100 + month(date)) AS yyyymm, count(*) AS rows, CAST(SUM(coalesce(TRY_CAST(amount AS DECIMAL(28,6)), 0)) AS DOUBLE) AS amount, min(date) AS min_date, max(date) AS max_date
FROM (SELECT CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, quantity * unitprice AS amount FROM staged_lines WHERE quantity >= 0 AND unitprice >= 0) f
GROUP BY 1
