-- The 100 uninspected reports that the cheapest model scores highest.
WITH labelled AS (
    SELECT DISTINCT s.*, (r.insp = 'fraud')::INT AS label
    FROM model_scores s JOIN reports r USING (row_id)
    WHERE isfinite(s.score) AND r.insp IN ('ok', 'fraud')
),
decided AS (
    SELECT labelled.*, (score > if(isfinite(threshold), threshold, 0.5))::INT AS prediction
    FROM labelled LEFT JOIN candidate_models USING (model_name)
),
counts AS (
    SELECT model_name, cohort,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn
    FROM decided
    GROUP BY ALL
),
cheapest AS (
    SELECT model_name FROM counts WHERE cohort = 'valid' ORDER BY 1000 * (tp + fp) + 20000 * fn, model_name LIMIT 1
)
SELECT (row_number() OVER (ORDER BY score DESC, row_id))::INT AS place, row_id, model_name, score, id, prod
FROM (SELECT DISTINCT * FROM model_scores) JOIN cheapest USING (model_name) JOIN reports USING (row_id)
WHERE isfinite(score) AND insp = 'unkn'
QUALIFY place <= 100
