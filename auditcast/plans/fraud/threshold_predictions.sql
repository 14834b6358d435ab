-- Every logged score's class at its model's threshold, with the report's label.
WITH scores AS (
    SELECT DISTINCT s.*, if(isfinite(threshold), threshold, 0.5) AS threshold
    FROM model_scores s LEFT JOIN candidate_models USING (model_name)
)
SELECT row_id, model_name, cohort, threshold, if(isfinite(score), score > threshold, NULL)::INT AS prediction,
       CASE insp WHEN 'fraud' THEN 1 WHEN 'ok' THEN 0 END AS label
FROM scores LEFT JOIN reports USING (row_id)
