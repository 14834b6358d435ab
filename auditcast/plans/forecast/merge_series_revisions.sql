-- The cells that remain after each one's latest revision.
WITH points AS (
    SELECT DISTINCT * FROM series_points WHERE isfinite(reading)
),
winners AS (
    SELECT * FROM series_revisions
    QUALIFY row_number() OVER (PARTITION BY panel_id, series, yr ORDER BY issued_at DESC, revision_id DESC) = 1
),
cells AS (
    SELECT panel_id, series, yr, coalesce(w.reading, p.reading) AS reading, revision_id,
           CASE WHEN revision_id IS NULL THEN 'kept'
                WHEN p.reading IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM points p FULL JOIN winners w USING (panel_id, series, yr)
    WHERE revision_id IS NULL OR isfinite(w.reading)
)
SELECT * FROM cells
