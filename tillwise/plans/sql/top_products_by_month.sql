-- Ten highest-revenue stock codes per month.
WITH p AS (
    SELECT (year(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE)) * 100 + month(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE))) AS yyyymm, stockcode AS StockCode, CAST(SUM(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS DOUBLE) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM staged_lines
    WHERE quantity >= 0 AND unitprice >= 0 AND invoicedate IS NOT NULL AND stockcode IS NOT NULL
    GROUP BY 1, 2
)
SELECT yyyymm, CAST(rank AS INTEGER) AS rank, StockCode, revenue, units
FROM (SELECT *, row_number() OVER (PARTITION BY yyyymm ORDER BY revenue DESC, StockCode ASC) AS rank FROM p) t
WHERE rank <= 10
