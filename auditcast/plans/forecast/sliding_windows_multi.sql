-- Every run of three input and two target vectors over a panel's complete years.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
),
complete AS (
    SELECT panel_id, yr, list(series ORDER BY series) AS series_names, list(reading ORDER BY series) AS readings
    FROM (SELECT DISTINCT panel_id, yr FROM points)
    JOIN (SELECT DISTINCT panel_id, series FROM points) USING (panel_id)
    LEFT JOIN points USING (panel_id, series, yr)
    GROUP BY panel_id, yr
    HAVING count(reading) = count(*)
)
SELECT panel_id, yr AS end_yr, series_names,
       [lag(readings, 2) OVER in_time, lag(readings) OVER in_time, readings] AS inputs,
       [lead(readings) OVER in_time, lead(readings, 2) OVER in_time] AS targets
FROM complete
WINDOW in_time AS (PARTITION BY panel_id ORDER BY yr)
QUALIFY inputs[1] IS NOT NULL AND targets[2] IS NOT NULL
