-- One vector of readings per panel and year.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
)
SELECT panel_id, yr, list(series ORDER BY series) AS series_names, list(reading ORDER BY series) AS readings
FROM (SELECT DISTINCT panel_id, yr FROM points)
JOIN (SELECT DISTINCT panel_id, series FROM points) USING (panel_id)
LEFT JOIN points USING (panel_id, series, yr)
GROUP BY panel_id, yr
