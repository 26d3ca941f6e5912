-- Effective mode and parsed bounds of each requested load.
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
SELECT run_id, mode, start_ts, end_ts,
       (start_ts IS NULL OR end_ts IS NULL) AS whole_table,
       CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN NULL WHEN mode = 'backfill' THEN 'invoicedate' ELSE 'ingested_at' END AS time_column,
       CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN NULL ELSE mode = 'backfill' END AS end_closed
FROM runs
