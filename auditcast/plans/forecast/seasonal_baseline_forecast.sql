-- Two steps of y[t] = y[t-1] + y[t-12] - y[t-13], in closed form.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
),
whole AS (
    SELECT panel_id, series, max(yr) AS last_yr, list(reading ORDER BY yr) AS y
    FROM points
    GROUP BY panel_id, series
    HAVING count(*) >= 13 AND count(*) = max(yr) - min(yr) + 1
)
SELECT panel_id, series, step, last_yr + step AS yr, y[-1] + y[step - 13] - y[-13] AS forecast
FROM whole, (VALUES (1), (2)) steps(step)
