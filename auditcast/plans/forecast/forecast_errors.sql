-- The errors of each forecaster's latest evaluation of each series.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
),
latest AS (
    SELECT * FROM forecast_runs
    QUALIFY row_number() OVER (PARTITION BY model_name, panel_id, series, run_kind ORDER BY run_id DESC) = 1
),
elements AS (
    SELECT *, generate_subscripts(forecasts, 1)::INT AS step, unnest(forecasts) AS forecast FROM latest
),
steps AS (
    SELECT * EXCLUDE (forecasts), origin_yr + step AS yr FROM elements WHERE isfinite(forecast)
),
pairs AS (
    SELECT steps.*, reading AS actual FROM steps JOIN points USING (panel_id, series, yr) WHERE run_kind = 'evaluate'
),
combined AS (
    SELECT run_id, 100 * avg(abs((a.actual - f.forecast) / nullif(a.actual, 0))) AS mape_all_pairs
    FROM pairs a JOIN pairs f USING (run_id)
    GROUP BY run_id
)
SELECT model_name, panel_id, series, count(*)::INT AS n_pairs,
       sqrt(avg((actual - forecast) ** 2)) AS rmse,
       avg(abs(actual - forecast)) AS mae,
       100 * avg(abs((actual - forecast) / nullif(actual, 0))) AS mape,
       mape_all_pairs,
       printf('%.4f %%', mape) AS mape_text
FROM pairs JOIN combined USING (run_id)
GROUP BY model_name, panel_id, series, mape_all_pairs
