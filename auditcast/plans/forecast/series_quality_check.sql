-- Repeats, blanks, missing years, constancy and panel coverage per series.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
),
counted AS (
    SELECT panel_id, series, count(*) AS n_rows, count(DISTINCT (yr, reading)) AS n_distinct
    FROM series_points
    GROUP BY ALL
),
spans AS (
    SELECT panel_id, series, count(*) AS n, min(yr) AS first_yr, max(yr) AS last_yr,
           count(DISTINCT reading) = 1 AS is_constant
    FROM points
    GROUP BY ALL
),
panels AS (
    SELECT panel_id, count(DISTINCT yr) AS n_years FROM points GROUP BY ALL
)
SELECT panel_id, series, n_rows - n_distinct AS n_repeats, coalesce(n, 0) AS n_points,
       n_distinct - n_points AS n_blank, first_yr, last_yr, last_yr - first_yr + 1 - n AS n_missing,
       is_constant, n = n_years AS covers_panel
FROM counted LEFT JOIN spans USING (panel_id, series) LEFT JOIN panels USING (panel_id)
