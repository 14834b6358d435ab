-- Each report's two indicator positions, from the labelled reports' keys.
WITH keyed AS (
    SELECT row_id, insp, trunc(id)::BIGINT AS id, trunc(prod)::BIGINT AS prod
    FROM coded_reports
    WHERE insp IN ('ok', 'fraud', 'unkn') AND isfinite(id) AND isfinite(prod)
),
sellers AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS code FROM keyed WHERE insp <> 'unkn' GROUP BY id
),
products AS (
    SELECT prod, row_number() OVER (ORDER BY prod) - 1 AS code FROM keyed WHERE insp <> 'unkn' GROUP BY prod
),
sizes AS (
    SELECT (SELECT count(*) FROM sellers) AS a, (SELECT count(*) FROM products) AS b
)
SELECT row_id, coalesce(sellers.code, a) AS id_slot, a + 1 + coalesce(products.code, b) AS prod_slot, a + b + 2 AS width
FROM keyed LEFT JOIN sellers USING (id) LEFT JOIN products USING (prod), sizes
