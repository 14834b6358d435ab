-- Every gap with the mean of its five nearest donors of the same product.
WITH measured AS (
    SELECT * REPLACE (if(isfinite(quant), quant, NULL) AS quant, if(isfinite(val), val, NULL) AS val)
    FROM reports
),
measures AS (
    SELECT row_id, prod, 'quant' AS measure, quant AS amount, val AS other, avg(quant) OVER () AS overall FROM measured
    UNION ALL
    SELECT row_id, prod, 'val', val, quant, avg(val) OVER () FROM measured
),
nearest AS (
    SELECT g.row_id, g.measure, g.overall, d.amount
    FROM measures g
    LEFT JOIN measures d
      ON g.prod = d.prod AND g.measure = d.measure AND d.amount + d.other + g.other IS NOT NULL
    WHERE g.amount IS NULL
    QUALIFY row_number() OVER (PARTITION BY g.row_id, g.measure ORDER BY abs(g.other - d.other), d.row_id) <= 5
)
SELECT row_id, measure, count(amount)::INT AS n_donors, coalesce(avg(amount), any_value(overall)) AS filled
FROM nearest
GROUP BY row_id, measure
