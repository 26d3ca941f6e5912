-- Customer dimension after every run upserted the customers of its window.
WITH runs AS (
    SELECT run_id, coalesce(lower(mode), 'incremental') AS mode,
           CASE WHEN regexp_matches(start_arg, '^\d{4}-\d{2}-\d{2}$') THEN CAST(start_arg || ' 00:00:00+00' AS TIMESTAMPTZ)
            WHEN regexp_matches(start_arg, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$') THEN CAST(start_arg || '+00' AS TIMESTAMPTZ)
            ELSE CAST(start_arg AS TIMESTAMPTZ) END AS start_ts,
           CASE WHEN regexp_matches(end_arg, '^\d{4}-\d{2}-\d{2}$') THEN CAST(end_arg || ' 00:00:00+00' AS TIMESTAMPTZ)
            WHEN regexp_matches(end_arg, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$') THEN CAST(end_arg || '+00' AS TIMESTAMPTZ)
            ELSE CAST(end_arg AS TIMESTAMPTZ) END AS end_ts
    FROM load_runs
), sel AS (
    SELECT r.run_id, s.customerid, s.country, s.ingested_at, s.invoicedate
    FROM staged_lines s JOIN runs r ON (r.start_ts IS NULL OR r.end_ts IS NULL
         OR (r.mode = 'backfill' AND s.invoicedate >= r.start_ts AND s.invoicedate <= r.end_ts)
         OR (r.mode <> 'backfill' AND s.ingested_at >= r.start_ts AND s.ingested_at < r.end_ts))
    WHERE s.customerid IS NOT NULL
)
SELECT customerid AS CustomerID, country AS customer_country
FROM (SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY run_id DESC, ingested_at DESC NULLS LAST,
                                   invoicedate DESC NULLS LAST, country DESC NULLS LAST) AS rn FROM sel) t
WHERE rn = 1
