-- Every run of three inputs and two targets per series.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
)
SELECT panel_id, series, yr AS end_yr,
       [lag(reading, 2) OVER in_time, lag(reading) OVER in_time, reading] AS inputs,
       [lead(reading) OVER in_time, lead(reading, 2) OVER in_time] AS targets
FROM points
WINDOW in_time AS (PARTITION BY panel_id, series ORDER BY yr)
QUALIFY inputs[1] IS NOT NULL AND targets[2] IS NOT NULL
