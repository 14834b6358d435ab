-- Each model's confusion counts and cost once all verdicts have arrived.
WITH standing AS (
    SELECT * FROM inspections
    WHERE verdict IN ('ok', 'fraud')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY inspected_at DESC, inspection_id DESC) = 1
),
labelled AS (
    SELECT DISTINCT s.*, (verdict = 'fraud')::INT AS label
    FROM model_scores s JOIN standing USING (row_id)
    WHERE cohort = 'score' AND isfinite(score)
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
SELECT model_name, tp, fp, fn, tn, -(1000 * (tp + fp) + 20000 * fn) AS cost FROM counts
