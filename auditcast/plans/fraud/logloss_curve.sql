-- Each model's mean cross-entropy per cohort and training round.
WITH logged AS (
    SELECT DISTINCT s.*, (r.insp = 'fraud')::INT AS label
    FROM staged_scores s JOIN reports r USING (row_id)
    WHERE r.insp IN ('ok', 'fraud')
),
elements AS (
    SELECT model_name, cohort, label, (generate_subscripts(probs, 1) - 1)::INT AS round_no, unnest(probs) AS p
    FROM logged
)
SELECT model_name, cohort, round_no, count(*) AS n_rows,
       avg(-ln(least(greatest(if(label = 1, p, 1 - p), 1e-7), 1 - 1e-7))) AS logloss
FROM elements
WHERE isfinite(p)
GROUP BY ALL
