-- Per month: facts, daily revenue and customer totals agree.
WITH f AS (
    SELECT CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, (year(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE)) * 100 + month(CAST(invoicedate AT TIME ZONE 'UTC' AS DATE))) AS yyyymm, customerid, coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0) AS amount
    FROM staged_lines WHERE quantity >= 0 AND unitprice >= 0
), fa AS (SELECT yyyymm, CAST(sum(amount) AS DOUBLE) AS fact_amount FROM f GROUP BY yyyymm),
   dr AS (SELECT yyyymm, CAST(sum(rev) AS DOUBLE) AS daily_revenue_total
          FROM (SELECT yyyymm, date, sum(amount) AS rev FROM f GROUP BY 1, 2) d GROUP BY yyyymm),
   ct AS (SELECT yyyymm, CAST(sum(rev) AS DOUBLE) AS customer_total
          FROM (SELECT yyyymm, customerid, sum(amount) AS rev FROM f GROUP BY 1, 2) c GROUP BY yyyymm)
SELECT fa.yyyymm, fact_amount, daily_revenue_total, customer_total,
       abs(fact_amount - daily_revenue_total) <= CASE WHEN fact_amount = 0 THEN 1e-6 ELSE abs(fact_amount) * 1e-6 END
   AND abs(fact_amount - customer_total) <= CASE WHEN fact_amount = 0 THEN 1e-6 ELSE abs(fact_amount) * 1e-6 END AS agree
FROM fa JOIN dr ON fa.yyyymm IS NOT DISTINCT FROM dr.yyyymm JOIN ct ON fa.yyyymm IS NOT DISTINCT FROM ct.yyyymm
