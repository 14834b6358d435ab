-- Gaps, zero quantities, null keys and repeats per label.
WITH measured AS (
    SELECT * REPLACE (if(isfinite(quant), quant, NULL) AS quant, if(isfinite(val), val, NULL) AS val)
    FROM reports
)
SELECT if(insp IN ('ok', 'fraud', 'unkn'), insp, 'other') AS label_group,
       count(*) AS n_reports,
       count(*) FILTER (id IS NULL OR prod IS NULL) AS n_null_key,
       count(*) FILTER (quant IS NULL) AS n_no_quant,
       count(*) FILTER (val IS NULL) AS n_no_val,
       count(*) FILTER (quant IS NULL AND val IS NULL) AS n_no_both,
       count(*) FILTER (quant = 0) AS n_zero_quant,
       count(*) - count(DISTINCT (id, prod, quant, val)) AS n_repeats
FROM measured
GROUP BY label_group
