WITH credits AS (
  SELECT row_number() OVER () AS id, invoiceno, customerid, stockcode, invoicedate, -quantity::BIGINT AS units
  FROM staged_lines WHERE starts_with(invoiceno, 'C') AND quantity < 0),
sales AS (
  SELECT invoiceno, customerid, stockcode, invoicedate, quantity
  FROM staged_lines WHERE NOT starts_with(invoiceno, 'C') AND quantity > 0 AND unitprice >= 0),
fits AS (
  SELECT c.id, s.invoiceno, s.invoicedate,
         row_number() OVER (PARTITION BY c.id ORDER BY s.invoicedate DESC, s.invoiceno DESC) AS place
  FROM credits c JOIN sales s ON s.customerid = c.customerid AND s.stockcode = c.stockcode
   AND s.invoicedate <= c.invoicedate AND s.quantity >= c.units)
SELECT c.invoiceno AS credit_invoice, c.customerid AS "CustomerID", c.stockcode AS "StockCode", c.invoicedate AS credit_time, c.units,
       f.invoiceno AS sale_invoice, f.invoicedate AS sale_time,
       date_diff('day', CAST(f.invoicedate AS DATE), CAST(c.invoicedate AS DATE)) AS days_after
FROM credits c LEFT JOIN fits f ON f.id = c.id AND f.place = 1
