-- Each model's valid reports by true and predicted class.
WITH labelled AS (
    SELECT DISTINCT s.*, (r.insp = 'fraud')::INT AS label
    FROM model_scores s JOIN reports r USING (row_id)
    WHERE isfinite(s.score) AND r.insp IN ('ok', 'fraud')
),
decided AS (
    SELECT labelled.*, (score > if(isfinite(threshold), threshold, 0.5))::INT AS prediction
    FROM labelled LEFT JOIN candidate_models USING (model_name)
)
SELECT model_name, cell.label, cell.prediction,
       count(*) FILTER (d.label = cell.label AND d.prediction = cell.prediction) AS n
FROM decided d, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(label, prediction)
WHERE cohort = 'valid'
GROUP BY ALL
