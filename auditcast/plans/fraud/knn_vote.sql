-- The vote of every uninspected report's three nearest inspected ones, found by comparing all pairs.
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
),
pairs AS NOT MATERIALIZED (
    SELECT r.row_id, d.row_id AS voter_id, d.label,
           (r.quant - d.quant) ** 2 + (r.val - d.val) ** 2 + (r.price - d.price) ** 2 AS squared
    FROM scaled r, scaled d
    WHERE r.label IS NULL AND d.label IS NOT NULL
),
reaches AS (
    SELECT row_id, list_max(min(squared, 3)) AS reach FROM pairs GROUP BY row_id
),
voters AS (
    SELECT * FROM pairs JOIN reaches USING (row_id)
    WHERE squared <= reach
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY squared, voter_id) <= 3
)
SELECT row_id, sum(label)::INT AS fraud_votes, (2 * sum(label) > count(*))::INT AS prediction,
       sqrt(max(squared)) AS radius
FROM voters
GROUP BY row_id
