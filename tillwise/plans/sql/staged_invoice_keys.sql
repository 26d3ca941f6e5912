-- Distinct staged invoice numbers.
SELECT DISTINCT invoiceno
FROM staged_lines
WHERE invoiceno IS NOT NULL
