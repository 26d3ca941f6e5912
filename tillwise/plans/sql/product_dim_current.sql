-- Latest loaded row per stock code (ties: greatest description).
SELECT StockCode, product_desc
FROM (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY loaded_at DESC, product_desc DESC) AS rn
      FROM product_dim) t
WHERE rn = 1
