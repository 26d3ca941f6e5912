SELECT "CustomerID", max(customer_country) AS customer_country, loaded_at
FROM customer_dim JOIN (SELECT "CustomerID", max(loaded_at) AS loaded_at FROM customer_dim GROUP BY ALL) USING ("CustomerID", loaded_at)
GROUP BY ALL
