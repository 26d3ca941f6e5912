-- Days of 2009-2012 the calendar lacks.
SELECT CAST(d AS DATE) AS date
FROM range(DATE '2009-01-01', DATE '2013-01-01', INTERVAL 1 DAY) r(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM calendar_days)
