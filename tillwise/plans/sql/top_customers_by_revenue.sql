-- Twenty highest-revenue known customers and their share of all revenue.
WITH c AS (
    SELECT customerid, sum(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS rev
    FROM staged_lines WHERE quantity >= 0 AND unitprice >= 0 GROUP BY customerid
), tot AS (SELECT CAST(sum(rev) AS DOUBLE) AS total FROM c)
SELECT CAST(rank AS INTEGER) AS rank, CustomerID, revenue, revenue / total AS share
FROM (SELECT customerid AS CustomerID, CAST(rev AS DOUBLE) AS revenue,
             row_number() OVER (ORDER BY CAST(rev AS DOUBLE) DESC, customerid ASC) AS rank
      FROM c WHERE customerid IS NOT NULL) t, tot
WHERE rank <= 20
