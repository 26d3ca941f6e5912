-- Total amount per customer group.
SELECT customerid AS CustomerID, CAST(SUM(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS DOUBLE) AS monetary
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
GROUP BY customerid
