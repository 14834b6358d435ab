-- Each seller's and product's position in sorted order.
WITH keys AS (
    SELECT 'id' AS key_name, id AS key_value FROM reports
    UNION ALL
    SELECT 'prod', prod FROM reports
)
SELECT key_name, key_value, row_number() OVER (PARTITION BY key_name ORDER BY key_value) - 1 AS code,
       count(*) AS n_reports
FROM keys
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
