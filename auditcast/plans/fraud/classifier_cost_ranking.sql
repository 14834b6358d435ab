-- The models ranked by the cost of their valid decisions.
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
)
SELECT model_name, tp, fp, fn, -(1000 * (tp + fp) + 20000 * fn) AS cost,
       (rank() OVER (ORDER BY cost DESC))::INT AS cost_rank
FROM counts
WHERE cohort = 'valid'
