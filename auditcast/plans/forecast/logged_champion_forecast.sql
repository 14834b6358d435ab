-- Per series, two predictions of the forecaster with the lowest evaluation error.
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
errors AS (
    SELECT model_name, panel_id, series, sqrt(avg((actual - forecast) ** 2)) AS rmse_val FROM pairs GROUP BY ALL
),
predictions AS (
    SELECT * FROM steps WHERE run_kind = 'predict' AND step <= 2 QUALIFY count(*) OVER (PARTITION BY run_id) = 2
)
SELECT panel_id, series, step, yr, model_name, rmse_val, forecast
FROM errors JOIN predictions USING (model_name, panel_id, series)
QUALIFY rank() OVER (PARTITION BY panel_id, series ORDER BY printf('%.8e', rmse_val)::DOUBLE, model_name) = 1
