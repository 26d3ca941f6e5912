-- Revenue per (merged dimension country, month).
WITH dim AS (
    SELECT CustomerID, customer_country
    FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY loaded_at DESC, customer_country DESC) AS rn
          FROM customer_dim) t
    WHERE rn = 1
)
SELECT d.customer_country AS country, (year(CAST(s.invoicedate AT TIME ZONE 'UTC' AS DATE)) * 100 + month(CAST(s.invoicedate AT TIME ZONE 'UTC' AS DATE))) AS yyyymm, CAST(SUM(coalesce(TRY_CAST(s.quantity * s.unitprice AS DECIMAL(28,6)), 0)) AS DOUBLE) AS revenue,
       count(DISTINCT s.customerid) AS customers
FROM staged_lines s LEFT JOIN dim d ON s.customerid = d.CustomerID
WHERE s.quantity >= 0 AND s.unitprice >= 0
GROUP BY 1, 2
