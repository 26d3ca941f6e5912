-- Days of 2010-2029 the calendar lacks (the rows a top-up appends).
SELECT CAST(d AS DATE) AS date
FROM range(DATE '2010-01-01', DATE '2030-01-01', INTERVAL 1 DAY) r(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM calendar_days)
