-- Earlier sale days raised by late lines of one ingestion week.
WITH v AS (
    SELECT CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, ingested_at, quantity * unitprice AS amount
    FROM staged_lines WHERE quantity >= 0 AND unitprice >= 0
), w AS (
    SELECT date, CAST(SUM(coalesce(TRY_CAST(amount AS DECIMAL(28,6)), 0)) AS DOUBLE) AS added_revenue, count(*) AS lines
    FROM v WHERE ingested_at >= TIMESTAMPTZ '2011-11-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2011-11-08 00:00:00+00' AND date < DATE '2011-10-31'
    GROUP BY date
), p AS (
    SELECT date, CAST(SUM(coalesce(TRY_CAST(amount AS DECIMAL(28,6)), 0)) AS DOUBLE) AS prior_revenue FROM v WHERE ingested_at < TIMESTAMPTZ '2011-11-01 00:00:00+00' GROUP BY date
)
SELECT w.date, coalesce(p.prior_revenue, 0) AS prior_revenue, w.added_revenue, w.lines
FROM w LEFT JOIN p ON w.date = p.date
