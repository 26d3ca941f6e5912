-- Per month of an invoice's earliest time: invoices, mean value and mean lines.
WITH inv AS (
    SELECT invoiceno, min(invoicedate) AS first_time, sum(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS amount, count(*) AS lines
    FROM staged_lines
    WHERE quantity >= 0 AND unitprice >= 0 AND invoiceno IS NOT NULL
    GROUP BY invoiceno
)
SELECT (year(CAST(first_time AT TIME ZONE 'UTC' AS DATE)) * 100 + month(CAST(first_time AT TIME ZONE 'UTC' AS DATE))) AS yyyymm, count(*) AS invoices,
       CAST(sum(amount) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_amount,
       CAST(sum(lines) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_lines
FROM inv
WHERE first_time IS NOT NULL
GROUP BY 1
