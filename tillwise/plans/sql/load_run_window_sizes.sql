-- Per requested load, judged alone: selected lines, valid lines, invoices.
WITH runs AS (
    SELECT run_id, coalesce(lower(mode), 'incremental') AS mode,
           CASE WHEN regexp_matches(start_arg, '^\d{4}-\d{2}-\d{2}$') THEN CAST(start_arg || ' 00:00:00+00' AS TIMESTAMPTZ)
            WHEN regexp_matches(start_arg, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$') THEN CAST(start_arg || '+00' AS TIMESTAMPTZ)
            ELSE CAST(start_arg AS TIMESTAMPTZ) END AS start_ts,
           CASE WHEN regexp_matches(end_arg, '^\d{4}-\d{2}-\d{2}$') THEN CAST(end_arg || ' 00:00:00+00' AS TIMESTAMPTZ)
            WHEN regexp_matches(end_arg, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$') THEN CAST(end_arg || '+00' AS TIMESTAMPTZ)
            ELSE CAST(end_arg AS TIMESTAMPTZ) END AS end_ts
    FROM load_runs
)
SELECT r.run_id, count(s.line_id) AS lines,
       count(*) FILTER (WHERE s.quantity >= 0 AND s.unitprice >= 0) AS valid_lines,
       count(DISTINCT s.invoiceno) AS invoices
FROM runs r
LEFT JOIN (SELECT *, 1 AS line_id FROM staged_lines) s ON (r.start_ts IS NULL OR r.end_ts IS NULL
         OR (r.mode = 'backfill' AND s.invoicedate >= r.start_ts AND s.invoicedate <= r.end_ts)
         OR (r.mode <> 'backfill' AND s.ingested_at >= r.start_ts AND s.ingested_at < r.end_ts))
GROUP BY r.run_id
