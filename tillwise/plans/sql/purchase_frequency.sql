-- Distinct invoices per customer group.
SELECT customerid AS CustomerID, count(DISTINCT invoiceno) AS frequency
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
GROUP BY customerid
