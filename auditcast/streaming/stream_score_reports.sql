-- Every uninspected report's log odds of fraud under naive Bayes on the raw measures.
WITH usable AS (
    SELECT row_id, CASE insp WHEN 'fraud' THEN 1 WHEN 'ok' THEN 0 END AS label, quant, val, val / quant AS price
    FROM reports
    WHERE isfinite(quant) AND isfinite(val) AND quant <> 0
),
features AS (
    SELECT row_id, label, unnest(range(3)) AS feature, unnest([quant, val, price]) AS x FROM usable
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
SELECT row_id, log_odds, (log_odds > 0)::INT AS prediction
FROM reports LEFT JOIN scored USING (row_id)
WHERE insp = 'unkn'
