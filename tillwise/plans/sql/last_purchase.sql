-- Latest invoice time per customer group.
SELECT customerid AS CustomerID, max(invoicedate) AS last_purchase
FROM staged_lines
WHERE quantity >= 0 AND unitprice >= 0
GROUP BY customerid
