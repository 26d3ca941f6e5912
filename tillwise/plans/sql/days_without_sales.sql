-- Calendar days of 2010-2011 with no valid sale, with ISO weekday.
SELECT DISTINCT date, CAST(isodow(date) AS INTEGER) AS weekday
FROM calendar_days
WHERE date BETWEEN DATE '2010-01-01' AND DATE '2011-12-31'
  AND date NOT IN (SELECT CAST(invoicedate AT TIME ZONE 'UTC' AS DATE) FROM staged_lines WHERE quantity >= 0 AND unitprice >= 0 AND invoicedate IS NOT NULL)
