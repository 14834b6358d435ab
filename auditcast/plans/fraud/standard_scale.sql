-- The three measures, each standardised over its own non-missing values.
WITH measured AS (
    SELECT * REPLACE (if(isfinite(quant), quant, NULL) AS quant, if(isfinite(val), val, NULL) AS val)
    FROM reports
),
priced AS (
    SELECT *, val / nullif(quant, 0) AS price FROM measured
)
SELECT row_id,
       (quant - avg(quant) OVER ()) / coalesce(nullif(stddev_pop(quant) OVER (), 0), 1) AS quant_z,
       (val - avg(val) OVER ()) / coalesce(nullif(stddev_pop(val) OVER (), 0), 1) AS val_z,
       (price - avg(price) OVER ()) / coalesce(nullif(stddev_pop(price) OVER (), 0), 1) AS price_z
FROM priced
