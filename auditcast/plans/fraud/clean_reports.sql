-- Encoded reports whose gaps are filled from the five nearest, found by comparing all pairs.
WITH measured AS (
    SELECT * REPLACE (if(isfinite(quant), quant, NULL) AS quant, if(isfinite(val), val, NULL) AS val)
    FROM reports
),
coded AS (
    SELECT row_id, dense_rank() OVER (ORDER BY id) - 1 AS id, dense_rank() OVER (ORDER BY prod) - 1 AS prod,
           quant, val, insp
    FROM measured
    WHERE id IS NOT NULL AND prod IS NOT NULL
),
pairs AS NOT MATERIALIZED (
    SELECT r.row_id, d.row_id AS donor_id, d.quant, d.val,
           ((r.id - d.id) ** 2 + (r.prod - d.prod) ** 2 + coalesce(r.quant - d.quant, r.val - d.val, 0) ** 2)
               * if(coalesce(r.quant - d.quant, r.val - d.val) IS NULL, 6, 4) AS distance
    FROM coded r, coded d
    WHERE r.quant IS NULL OR r.val IS NULL
),
reaches AS (
    SELECT row_id, greatest(list_max(min(distance, 5) FILTER (quant IS NOT NULL)),
                            list_max(min(distance, 5) FILTER (val IS NOT NULL))) AS reach
    FROM pairs
    GROUP BY row_id
),
fills AS (
    SELECT row_id,
           list_avg((list(quant ORDER BY distance, donor_id) FILTER (quant IS NOT NULL))[:5]) AS quant,
           list_avg((list(val ORDER BY distance, donor_id) FILTER (val IS NOT NULL))[:5]) AS val
    FROM pairs JOIN reaches USING (row_id)
    WHERE distance <= reach
    GROUP BY row_id
)
SELECT row_id, id, prod, coalesce(c.quant, f.quant) AS quant, coalesce(c.val, f.val) AS val, insp
FROM coded c LEFT JOIN fills f USING (row_id)
