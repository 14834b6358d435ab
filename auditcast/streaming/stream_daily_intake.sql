-- Reports per UTC day once all have arrived.
WITH measured AS (
    SELECT * REPLACE (if(isfinite(quant), quant, NULL) AS quant, if(isfinite(val), val, NULL) AS val)
    FROM reports
)
SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_day,
       count(*) AS n_reports,
       count(*) FILTER (insp = 'ok') AS n_ok,
       count(*) FILTER (insp = 'fraud') AS n_fraud,
       count(*) FILTER (insp = 'unkn') AS n_unkn,
       count(*) FILTER (quant IS NULL OR val IS NULL) AS n_gaps
FROM measured
WHERE reported_at IS NOT NULL
GROUP BY report_day
