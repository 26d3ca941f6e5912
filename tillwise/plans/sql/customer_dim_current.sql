-- Latest loaded row per customer (ties: greatest country).
SELECT CustomerID, customer_country
FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY loaded_at DESC, customer_country DESC) AS rn
      FROM customer_dim) t
WHERE rn = 1
