-- Per ingestion day: lines, late, very late and largest lag in days.
SELECT ingest_day, count(*) AS lines, count(*) FILTER (WHERE lag > 1) AS late_lines,
       count(*) FILTER (WHERE lag > 28) AS very_late_lines, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_day, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) - CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) AS lag
      FROM staged_lines WHERE ingested_at IS NOT NULL AND invoicedate IS NOT NULL) t
GROUP BY ingest_day
