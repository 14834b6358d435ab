-- Every finite step of every evaluation run, next to the reading of its year.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
),
elements AS (
    SELECT *, generate_subscripts(forecasts, 1)::INT AS step, unnest(forecasts) AS forecast FROM forecast_runs
),
steps AS (
    SELECT * EXCLUDE (forecasts), origin_yr + step AS yr FROM elements WHERE isfinite(forecast)
)
SELECT run_id, step, yr, forecast, reading AS actual, reading - forecast AS residual
FROM steps LEFT JOIN points USING (panel_id, series, yr)
WHERE run_kind = 'evaluate'
