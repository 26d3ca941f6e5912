-- Daily revenue of the replayed fact table.
WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS line_id FROM staged_lines),
runs AS (
    SELECT run_id, coalesce(lower(mode), 'incremental') AS mode,
           CASE WHEN regexp_matches(start_arg, '^\d{4}-\d{2}-\d{2}$') THEN CAST(start_arg || ' 00:00:00+00' AS TIMESTAMPTZ)
            WHEN regexp_matches(start_arg, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$') THEN CAST(start_arg || '+00' AS TIMESTAMPTZ)
            ELSE CAST(start_arg AS TIMESTAMPTZ) END AS start_ts,
           CASE WHEN regexp_matches(end_arg, '^\d{4}-\d{2}-\d{2}$') THEN CAST(end_arg || ' 00:00:00+00' AS TIMESTAMPTZ)
            WHEN regexp_matches(end_arg, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$') THEN CAST(end_arg || '+00' AS TIMESTAMPTZ)
            ELSE CAST(end_arg AS TIMESTAMPTZ) END AS end_ts
    FROM load_runs
), sel AS (
    SELECT r.run_id, s.*
    FROM lines s JOIN runs r ON (r.start_ts IS NULL OR r.end_ts IS NULL
         OR (r.mode = 'backfill' AND s.invoicedate >= r.start_ts AND s.invoicedate <= r.end_ts)
         OR (r.mode <> 'backfill' AND s.ingested_at >= r.start_ts AND s.ingested_at < r.end_ts))
    WHERE s.quantity >= 0 AND s.unitprice >= 0
), first_run AS (
    SELECT invoiceno, invoicedate, min(run_id) AS run_id FROM sel GROUP BY invoiceno, invoicedate
), kept AS (
    SELECT DISTINCT sel.line_id
    FROM sel JOIN first_run f
      ON sel.invoiceno IS NOT DISTINCT FROM f.invoiceno AND sel.invoicedate IS NOT DISTINCT FROM f.invoicedate
     AND sel.run_id = f.run_id
)
SELECT CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS date, CAST(SUM(coalesce(TRY_CAST(quantity * unitprice AS DECIMAL(28,6)), 0)) AS DOUBLE) AS revenue
FROM lines
WHERE line_id IN (SELECT line_id FROM kept)
GROUP BY 1
