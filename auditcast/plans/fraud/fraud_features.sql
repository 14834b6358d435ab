-- Scaled measures, pair means and degree-2 terms, with all statistics from the labelled reports.
WITH usable AS (
    SELECT row_id, CASE insp WHEN 'fraud' THEN 1 WHEN 'ok' THEN 0 END AS label,
           trunc(id)::BIGINT AS id, trunc(prod)::BIGINT AS prod, quant, val, val / quant AS price
    FROM coded_reports
    WHERE insp IN ('ok', 'fraud', 'unkn') AND quant <> 0
      AND isfinite(id) AND isfinite(prod) AND isfinite(quant) AND isfinite(val)
),
scaled AS (
    SELECT * REPLACE (
        (quant - avg(quant) FILTER (label IS NOT NULL) OVER ())
            / coalesce(nullif(stddev_pop(quant) FILTER (label IS NOT NULL) OVER (), 0), 1) AS quant,
        (val - avg(val) FILTER (label IS NOT NULL) OVER ())
            / coalesce(nullif(stddev_pop(val) FILTER (label IS NOT NULL) OVER (), 0), 1) AS val,
        (price - avg(price) FILTER (label IS NOT NULL) OVER ())
            / coalesce(nullif(stddev_pop(price) FILTER (label IS NOT NULL) OVER (), 0), 1) AS price)
    FROM usable
    QUALIFY count(label) OVER () > 0
)
SELECT *,
       coalesce(avg(quant) FILTER (label IS NOT NULL) OVER pair, 0) AS avg_quant,
       coalesce(avg(val) FILTER (label IS NOT NULL) OVER pair, 0) AS avg_val,
       coalesce(avg(price) FILTER (label IS NOT NULL) OVER pair, 0) AS avg_price,
       quant AS feature1, val AS feature2, quant * quant AS feature3, quant * val AS feature4, val * val AS feature5
FROM scaled
WINDOW pair AS (PARTITION BY id, prod)
