-- Each model's cheapest threshold, found by trying every candidate on every valid row.
WITH labelled AS (
    SELECT DISTINCT s.*, (r.insp = 'fraud')::INT AS label
    FROM model_scores s JOIN reports r USING (row_id)
    WHERE isfinite(s.score) AND r.insp IN ('ok', 'fraud')
),
candidates AS (
    SELECT DISTINCT model_name, unnest([score, NULL]) AS threshold FROM labelled WHERE cohort = 'valid'
),
decided AS (
    SELECT model_name, threshold, label, coalesce(score > threshold, true)::INT AS prediction
    FROM candidates JOIN labelled USING (model_name)
    WHERE cohort = 'valid'
),
counts AS (
    SELECT model_name, threshold,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn
    FROM decided
    GROUP BY ALL
)
SELECT model_name, threshold, tp, fp, fn, -(1000 * (tp + fp) + 20000 * fn) AS cost
FROM counts
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost DESC, tp + fp) = 1
