-- Features of each customer as known on the first of each month, and purchases of the next 90 days.
WITH snapshots AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2010-04-01', TIMESTAMP '2011-10-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot),
sales AS (
  SELECT customerid, invoiceno, invoicedate AT TIME ZONE 'UTC' AS sold, ingested_at AT TIME ZONE 'UTC' AS known,
         coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0) AS amount
  FROM staged_lines WHERE quantity >= 0 AND unitprice >= 0 AND customerid IS NOT NULL AND invoicedate IS NOT NULL),
features AS (
  SELECT snapshot, customerid, CAST(snapshot - CAST(max(sold) AS DATE) AS INTEGER) AS recency_days,
         count(DISTINCT invoiceno) AS frequency, CAST(sum(amount) AS DOUBLE) AS monetary
  FROM snapshots JOIN sales ON sold < snapshot AND known < snapshot GROUP BY snapshot, customerid),
outcomes AS (
  SELECT snapshot, customerid, CAST(sum(amount) AS DOUBLE) AS next_revenue
  FROM snapshots JOIN sales ON sold >= snapshot AND sold < snapshot + INTERVAL 90 DAY GROUP BY ALL)
SELECT f.snapshot, f.customerid AS "CustomerID", recency_days, frequency, monetary,
       o.customerid IS NOT NULL AS buys_again, coalesce(next_revenue, 0) AS next_revenue
FROM features f LEFT JOIN outcomes o ON o.snapshot = f.snapshot AND o.customerid = f.customerid
