-- Every uninspected report's log odds of fraud under Gaussian naive Bayes.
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
features AS (
    SELECT row_id, label, unnest(range(5)) AS feature, unnest([id, prod, quant, val, price]) AS x FROM scaled
),
smoothing AS (
    SELECT 1e-9 * max(variance) AS raise
    FROM (SELECT var_pop(x) AS variance FROM features WHERE label IS NOT NULL GROUP BY feature)
),
model AS (
    SELECT label, feature, count(*) AS n, avg(x) AS mean, var_pop(x) + raise AS variance
    FROM features, smoothing
    WHERE label IS NOT NULL AND raise > 0
    GROUP BY label, feature, raise
),
scored AS (
    SELECT row_id, ln(any_value(fraud.n / ok.n)) + sum(
               ln(ok.variance / fraud.variance)
               + (x - ok.mean) ** 2 / ok.variance - (x - fraud.mean) ** 2 / fraud.variance
           ) / 2 AS log_odds
    FROM features f JOIN model ok USING (feature) JOIN model fraud USING (feature)
    WHERE f.label IS NULL AND ok.label = 0 AND fraud.label = 1
    GROUP BY row_id
)
SELECT row_id, log_odds, (log_odds > 0)::INT AS prediction FROM scored
