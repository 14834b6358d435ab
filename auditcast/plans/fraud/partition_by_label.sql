-- Every coded report's cohort, label, whole keys and unit price.
SELECT row_id,
       CASE WHEN insp IN ('ok', 'fraud') THEN 'labelled'
            WHEN insp = 'unkn' THEN 'scoring'
            ELSE 'rejected' END AS cohort,
       CASE insp WHEN 'fraud' THEN 1 WHEN 'ok' THEN 0 END AS label,
       try_cast(trunc(id) AS BIGINT) AS id,
       try_cast(trunc(prod) AS BIGINT) AS prod,
       if(isfinite(quant) AND isfinite(val) AND quant <> 0, val / quant, NULL) AS price
FROM coded_reports
