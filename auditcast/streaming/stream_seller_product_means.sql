-- Mean measures per seller and product once all reports have arrived.
WITH measured AS (
    SELECT * REPLACE (if(isfinite(quant), quant, NULL) AS quant, if(isfinite(val), val, NULL) AS val)
    FROM reports
)
SELECT id, prod, count(*) AS n_reports, avg(quant) AS avg_quant, avg(val) AS avg_val,
       avg(val / nullif(quant, 0)) AS avg_price
FROM measured
WHERE id IS NOT NULL AND prod IS NOT NULL
GROUP BY id, prod
