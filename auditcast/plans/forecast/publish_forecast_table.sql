-- Each forecaster's latest predictions, as one vector per panel and year.
WITH latest AS (
    SELECT * FROM forecast_runs
    QUALIFY row_number() OVER (PARTITION BY model_name, panel_id, series, run_kind ORDER BY run_id DESC) = 1
),
predictions AS (
    SELECT * FROM latest WHERE run_kind = 'predict'
),
elements AS (
    SELECT *, generate_subscripts(forecasts, 1)::INT AS step, unnest(forecasts) AS forecast FROM predictions
),
steps AS (
    SELECT * EXCLUDE (forecasts), origin_yr + step AS yr FROM elements WHERE isfinite(forecast)
)
SELECT model_name, panel_id, yr, list(series ORDER BY series) AS series_names,
       list(forecast ORDER BY series) AS forecasts
FROM (SELECT DISTINCT model_name, panel_id, yr FROM steps)
JOIN (SELECT model_name, panel_id, series FROM predictions) USING (model_name, panel_id)
LEFT JOIN steps USING (model_name, panel_id, series, yr)
GROUP BY model_name, panel_id, yr
