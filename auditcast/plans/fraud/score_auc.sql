-- The share of (fraud, ok) pairs that each model ranks right, found by comparing all pairs.
WITH labelled AS (
    SELECT DISTINCT s.*, (r.insp = 'fraud')::INT AS label
    FROM model_scores s JOIN reports r USING (row_id)
    WHERE isfinite(s.score) AND r.insp IN ('ok', 'fraud')
),
sizes AS (
    SELECT model_name, cohort, count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (label = 0) AS n_ok
    FROM labelled
    GROUP BY ALL
),
shares AS (
    SELECT model_name, cohort, avg((sign(fraud.score - ok.score) + 1) / 2) AS auc
    FROM labelled fraud JOIN labelled ok USING (model_name, cohort)
    WHERE fraud.label = 1 AND ok.label = 0
    GROUP BY ALL
)
SELECT * FROM sizes LEFT JOIN shares USING (model_name, cohort)
