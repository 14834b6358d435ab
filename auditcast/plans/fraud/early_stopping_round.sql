-- Where each training run stops with patience 10 on valid AUC, and its best round until then.
WITH logged AS (
    SELECT DISTINCT s.*, (r.insp = 'fraud')::INT AS label
    FROM staged_scores s JOIN reports r USING (row_id)
    WHERE r.insp IN ('ok', 'fraud')
),
elements AS (
    SELECT model_name, cohort, label, (generate_subscripts(probs, 1) - 1)::INT AS round_no, unnest(probs) AS p
    FROM logged
),
valid AS (
    SELECT * FROM elements WHERE cohort = 'valid' AND isfinite(p)
),
curve AS (
    SELECT model_name, round_no, sum(sign(fraud.p - ok.p) + 1) / (2 * count(*)) AS auc
    FROM valid fraud JOIN valid ok USING (model_name, round_no)
    WHERE fraud.label = 1 AND ok.label = 0
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(auc > max(auc) OVER earlier, true) AS improves
    FROM curve
    WINDOW earlier AS (PARTITION BY model_name ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
watched AS (
    SELECT *, NOT bool_or(improves) OVER (PARTITION BY model_name ORDER BY round_no ROWS 9 PRECEDING) AS stalled
    FROM marked
),
stops AS (
    SELECT model_name, coalesce(min(round_no) FILTER (stalled), max(round_no)) AS stop_round,
           bool_or(stalled) AS stopped
    FROM watched
    GROUP BY ALL
)
SELECT model_name, max(round_no) AS best_round, max(auc) AS best_auc, stop_round, stopped
FROM marked JOIN stops USING (model_name)
WHERE improves AND round_no <= stop_round
GROUP BY ALL
