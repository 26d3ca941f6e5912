-- Lines the fact load rejects, with reasons.
SELECT * FROM (
    SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, ingested_at,
           list_filter([CASE WHEN quantity IS NULL THEN 'null_quantity' END,
                        CASE WHEN quantity < 0 THEN 'negative_quantity' END,
                        CASE WHEN unitprice IS NULL THEN 'null_price' END,
                        CASE WHEN unitprice < 0 THEN 'negative_price' END], lambda x: x IS NOT NULL) AS reasons
    FROM staged_lines
) t
WHERE len(reasons) > 0
