-- Every point's number, its side of the 80% cut, and whether validation windows draw on it.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY panel_id, series ORDER BY yr))::INT AS point_no,
           4 * count(*) OVER (PARTITION BY panel_id, series) // 5 AS n_train
    FROM points
)
SELECT panel_id, series, yr, reading, point_no, if(point_no <= n_train, 'train', 'valid') AS cohort,
       point_no >= n_train - 3 AS in_context
FROM numbered
