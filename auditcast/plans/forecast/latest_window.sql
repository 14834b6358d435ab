-- Each series' last three points.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
)
SELECT panel_id, series, list(yr ORDER BY yr)[-3] AS first_yr, max(yr) AS last_yr,
       list(reading ORDER BY yr)[-3:] AS inputs
FROM points
GROUP BY panel_id, series
HAVING count(*) >= 3
