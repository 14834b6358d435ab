-- Every request's status and, if its series exists, the series' points.
WITH known AS (
    SELECT panel_id, series,
           coalesce(list(yr ORDER BY yr) FILTER (isfinite(reading)), []) AS yrs,
           coalesce(list(reading ORDER BY yr) FILTER (isfinite(reading)), []) AS readings
    FROM (SELECT DISTINCT * FROM series_points)
    GROUP BY panel_id, series
)
SELECT request_id,
       CASE WHEN yrs IS NOT NULL THEN 'ok'
            WHEN panel_id IN (SELECT panel_id FROM known) THEN 'unknown_series'
            ELSE 'unknown_panel' END AS status,
       yrs, readings
FROM series_requests LEFT JOIN known USING (panel_id, series)
