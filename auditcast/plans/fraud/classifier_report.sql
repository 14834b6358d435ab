-- Four metrics per model on train and valid rows, and the model's place.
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
metrics AS (
    SELECT model_name, cohort,
           (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc,
           (tp + tn) / (tp + fp + fn + tn) AS acc,
           coalesce((tp * tn - fp * fn)
               / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM counts
)
SELECT model_name, (row_number() OVER (ORDER BY v.mcc DESC NULLS LAST, v.f1 DESC NULLS LAST, model_name))::INT AS place,
       t.auc AS auc_train, v.auc AS auc_valid, t.acc AS acc_train, v.acc AS acc_valid,
       t.mcc AS matthew_corr_train, v.mcc AS matthew_corr_valid, t.f1 AS f1_score_train, v.f1 AS f1_score_valid
FROM (FROM metrics WHERE cohort = 'train') t FULL JOIN (FROM metrics WHERE cohort = 'valid') v USING (model_name)
