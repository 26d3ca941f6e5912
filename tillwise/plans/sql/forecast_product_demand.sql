-- Exponential smoothing of each product's weekly units with the weight that missed the past weeks by least.
WITH RECURSIVE weekly AS (
  SELECT stockcode AS code, CAST(floor((CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) - DATE '2010-01-04') / 7) AS INTEGER) AS week,
         CAST(sum(quantity) AS DOUBLE) AS units
  FROM staged_lines
  WHERE quantity >= 0 AND unitprice >= 0 AND stockcode IS NOT NULL
    AND invoicedate >= TIMESTAMPTZ '2010-01-04 00:00:00+00' AND invoicedate < TIMESTAMPTZ '2011-12-26 00:00:00+00'
  GROUP BY ALL),
series AS (
  SELECT s.code, s.week, coalesce(w.units, 0) AS units
  FROM (SELECT code, unnest(range(min(week), 103)) AS week FROM weekly GROUP BY code) s
  LEFT JOIN weekly w ON w.code = s.code AND w.week = s.week),
levels AS (
  SELECT code, week, i / 10 AS w, units AS level, CAST(0 AS DOUBLE) AS error
  FROM series, range(1, 10) t(i) QUALIFY week = min(week) OVER (PARTITION BY code)
  UNION ALL
  SELECT l.code, s.week, w, w * units + (1 - w) * level, error + (units - level) * (units - level)
  FROM levels l JOIN series s ON s.code = l.code AND s.week = l.week + 1),
sizes AS (SELECT code, count(*) AS weeks, sum(units * units) AS squares FROM series GROUP BY code),
last AS (SELECT *, min(error) OVER (PARTITION BY code) AS min_error FROM levels JOIN sizes USING (code) WHERE week = 102)
SELECT code AS "StockCode", weeks, w AS weight, level AS next_week_units
FROM last
QUALIFY row_number() OVER (PARTITION BY code ORDER BY error > min_error + 1e-9 * squares, w) = 1
