-- Uninspected reports, encoded and filled from the complete inspected ones by comparing all pairs.
WITH measured AS (
    SELECT * REPLACE (if(isfinite(quant), quant, NULL) AS quant, if(isfinite(val), val, NULL) AS val)
    FROM reports
),
inspected AS (
    SELECT * FROM measured
    WHERE insp IN ('ok', 'fraud') AND id IS NOT NULL AND prod IS NOT NULL AND quant IS NOT NULL AND val IS NOT NULL
),
sellers AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS code FROM inspected GROUP BY id
),
products AS (
    SELECT prod, row_number() OVER (ORDER BY prod) - 1 AS code FROM inspected GROUP BY prod
),
coded AS (
    SELECT row_id, sellers.code AS id, products.code AS prod, quant, val, insp
    FROM measured LEFT JOIN sellers USING (id) LEFT JOIN products USING (prod)
),
nearest AS (
    SELECT r.row_id, d.quant, d.val
    FROM coded r, (FROM coded SEMI JOIN inspected USING (row_id)) d
    WHERE r.insp = 'unkn' AND (r.quant IS NULL OR r.val IS NULL)
    QUALIFY coalesce(r.id, r.prod, r.quant, r.val) IS NULL OR 5 >= row_number() OVER (
        PARTITION BY r.row_id
        ORDER BY coalesce(r.id - d.id, 0) ** 2 + coalesce(r.prod - d.prod, 0) ** 2
                 + coalesce(r.quant - d.quant, r.val - d.val, 0) ** 2, d.row_id)
),
fills AS (
    SELECT row_id, avg(quant) AS quant, avg(val) AS val FROM nearest GROUP BY row_id
)
SELECT row_id, id, prod, coalesce(c.quant, f.quant) AS quant, coalesce(c.val, f.val) AS val
FROM coded c LEFT JOIN fills f USING (row_id)
WHERE insp = 'unkn'
