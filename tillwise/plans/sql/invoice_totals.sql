-- One row per invoice over its valid lines.
SELECT invoiceno, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(SUM(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS DOUBLE) AS amount,
       min(invoicedate) AS first_time, max(invoicedate) AS last_time, count(DISTINCT customerid) AS customers
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0 AND invoiceno IS NOT NULL
GROUP BY invoiceno
