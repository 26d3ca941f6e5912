-- Active customers per cohort and months since the cohort month.
WITH cm AS (
    SELECT customerid, (year(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE)) * 100 + month(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE))) AS yyyymm, sum(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS amount
    FROM staged_lines
    WHERE quantity >= 0 AND unitprice >= 0 AND customerid IS NOT NULL AND invoicedate IS NOT NULL
    GROUP BY 1, 2
), first AS (SELECT customerid, min(yyyymm) AS cohort FROM cm GROUP BY customerid)
SELECT f.cohort, CAST((cm.yyyymm // 100 * 12 + cm.yyyymm % 100) - (f.cohort // 100 * 12 + f.cohort % 100) AS INTEGER) AS months_since,
       count(*) AS active_customers
FROM cm JOIN first f ON cm.customerid = f.customerid
GROUP BY 1, 2
